"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. All stages except the last return the ``documents`` columns and ignore any others.
Null and empty texts fail the quality rules; later stages treat null text as empty. Duplicate rows
are removed during near-deduplication, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.classifier import QUALITY_THRESHOLD, score_quality
from sensorlake.llm.near_duplicates import drop_near_duplicates
from sensorlake.llm.quality_rules import apply_rules, fit_references
from sensorlake.llm.queries import (
    train_quality_model,
    read_table,
    compute_packed_positions,
)
from sensorlake.llm.secret_scan import redact_secrets, scan_secrets
from sensorlake.session import build_session, new_scratch_path
from sensorlake.sources.tables import Table

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or match no language in the corpus."""
    return apply_rules(docs, fit_references(docs)).where("kept").select(_COLUMNS)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold.

    The classifier is trained on the raw corpus, which still contains the low-quality examples.
    """
    scored_df = score_quality(docs, train_quality_model(spark, sf_dir))
    return scored_df.where(F.col("score") >= QUALITY_THRESHOLD).select(_COLUMNS)


def keep_first_of_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest doc_id in each cluster."""
    return drop_near_duplicates(docs.select(_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder showing whether it looked live, and update n_chars."""
    redacted_df = redact_secrets(scan_secrets(docs.select(_COLUMNS)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and its offset in that sequence."""
    return compute_packed_positions(docs)


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_dedup", keep_first_of_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, writing each result under its stage name and reading it back.

    ``output_dir`` defaults to a new directory in the shared scratch location. Pass the directory of
    an interrupted run to resume it and skip the completed stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{output_dir}/{name}", docs.schema)
        if not stage_table.exists():
            result_df = stage(spark, docs, sf_dir)
            Table(spark, stage_table.path, result_df.schema).replace(result_df)
        docs = spark.read.parquet(*stage_table.live_folders())
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    chunks_df = run_pipeline(build_session(), args.data, args.output)
    chunks_df.selectExpr(
        "count(DISTINCT sequence_id) AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
