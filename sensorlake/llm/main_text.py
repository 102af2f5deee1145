"""Extract the main text of web pages by labelling their blocks with a conditional random field."""

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import MEBIBYTE, map_texts
from sensorlake.llm.columns import text_or_empty
from sensorlake.llm.crf import ChainModel, fit_crf
from sensorlake.llm.html_blocks import leaf_blocks
from sensorlake.llm.sampling import bottom_k_sample

_CHUNK_BYTES = 2 * MEBIBYTE


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 1_000, html: str = "html"
) -> ChainModel:
    """Fit the model to a pseudo-random sample of at most ``max_pages`` distinct labelled pages.

    Labels come from the markup: ``data-main="1"`` on a block element marks its content as main
    text, and a nested ``data-main="0"`` excludes a subtree. The attribute is never used as a
    feature. Null and empty pages are ignored, and a model trained on no pages extracts nothing.
    """
    pages = labelled_pages.select(text_or_empty(html).alias("html")).where("html != ''")
    sample = bottom_k_sample(pages.withColumn("draw", F.xxhash64("html")), max_pages)
    return fit_crf([leaf_blocks(row.html) for row in sample])


def extract_main_text(
    pages: DataFrame, model: ChainModel, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each full page's main blocks in order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. A null page, or
    one without main text, yields an empty string. All rows, including duplicates, and all other
    columns are preserved. An existing ``text`` column is overwritten. No shuffle is required.
    """

    def extract_page(page: str) -> str:
        blocks = leaf_blocks(page, model.weights)
        return "\n\n".join(
            block.text for block in compress(blocks, model.viterbi(blocks))
        )

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array([extract_page(page) for page in chunk.to_pylist()], pa.string())

    return pages.withColumn(
        "text", map_texts(extract_chunk, html, "string", _CHUNK_BYTES)
    )
