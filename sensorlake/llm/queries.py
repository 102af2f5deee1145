"""Predefined queries with the signature ``query(spark, data_dir)`` over a directory of corpus tables.

The directory contains the ``documents``, ``labels`` and ``pages`` Parquet tables. Tokenizer files
are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe, packing, warc
from sensorlake.llm.classifier import (
    QUALITY_THRESHOLD,
    QualityModel,
    score_quality,
    train_classifier,
)
from sensorlake.llm.columns import text_or_empty
from sensorlake.llm.near_duplicates import cluster_near_duplicates
from sensorlake.llm.quality_rules import BASE_COUNTS, apply_rules, fit_references
from sensorlake.llm.secret_scan import BASE_KINDS, scan_secrets
from sensorlake.llm.token_counts import count_tokens
from sensorlake.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from sensorlake.session import new_scratch_path
from sensorlake.sources.datasets import dataset_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = read_rank_file(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the max sequence length."""
    vocabulary = read_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > packing.MAX_SEQUENCE_LENGTH).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back and verify the records and return their metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    corruption_error = F.raise_error(
        F.concat_ws(" ", "fault", F.lit("in"), "archive", "archive_offset")
    )
    return (
        warc.read_archives(spark, archive_dir)
        .where(F.when(F.isnull("fault"), True).otherwise(corruption_error))
        .selectExpr(
            "page_id",
            "payload_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
            "record_type",
            "refers_to",
        )
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_classifier(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. 20% are held out of training for evaluation."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base kinds.

    A base span covers the full match, including an assignment's keyword. ``spans`` also contains a
    ``live`` span for each value, of any kind, that appears to be a real credential.
    """

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_distinct(spans)

    def count_findings(findings: Column, field: str, value: str) -> Column:
        return F.size(F.filter(findings, lambda finding: finding[field] == value)).cast(
            "long"
        )

    def build_span(finding: Column, start: Column, kind: Column) -> Column:
        order = F.array_position(F.lit([*BASE_KINDS, "live"]), kind)
        fields = {"start": start, "order": order, "kind": kind, "end": finding.end}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    secrets = F.col("secrets")
    base = F.filter(secrets, lambda finding: finding.kind.isin(*BASE_KINDS))
    base = F.sort_array(
        F.transform(
            base, lambda finding: build_span(finding, finding.match_start, finding.kind)
        )
    )
    live = F.filter(secrets, lambda finding: finding.verdict == "live")
    live = F.transform(
        live, lambda finding: build_span(finding, finding.start, finding.verdict)
    )
    spans = F.sort_array(F.concat(base, live))
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_findings(secrets, "kind", kind).alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(F.concat_ws(",", format_spans(base)), 256).alias("base_sha256"),
        F.concat_ws(",", format_spans(spans)).alias("spans"),
        F.size(format_spans(live)).cast("long").alias("n_live"),
        count_findings(secrets, "verdict", "example").alias("n_example"),
    )


def compute_packed_positions(documents: DataFrame) -> DataFrame:
    """Return the packed position and token id checksum of each piece of ``documents``."""
    vocabulary = read_tokenizer_json(resolve_tokenizer_path("byte_bpe_50k.json"))
    return packing.pack_pieces(
        packing.tokenize_and_split(documents, vocabulary).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return compute_packed_positions(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using references fit on the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return apply_rules(documents, fit_references(documents)).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "char_distance", "word_distance"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
