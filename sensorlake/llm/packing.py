"""Pack tokenized documents into training sequences with almost no padding.

Pieces of equal length are interchangeable, so packing is planned from the corpus's length histogram
(``packing_plan``). The plan is converted to slot ranges per length; executors then rank the pieces
within each length and look up their slots. Salting limits each ranking group to about the square
root of the number of pieces with that length.
"""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorlake.llm.arrays import RaggedArray, map_texts, counts_to_offsets
from sensorlake.llm.columns import ColumnNamespace
from sensorlake.llm.packing_plan import Layout, plan_layouts
from sensorlake.llm.token_counts import CHUNK_BYTES, make_vectorized_merger
from sensorlake.llm.vocabulary import Vocabulary
from sensorlake.operators.joins import hint_shuffle_join
from sensorlake.session import materialize
from sensorlake.sources.datasets import create_small_df

MAX_SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, ids_crc32: long, ids: array<int>>>"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "each",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame,
    vocabulary: Vocabulary,
    separator: int = 0,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full text, append ``separator``, and split it if it exceeds ``capacity``.

    Returns doc_id, piece (zero-based), start, length, ids_crc32 and ids. Only a document's first
    piece can be shorter than ``capacity``. The checksum covers the ids as little-endian 32-bit
    integers, so readers can verify the packed data. A null or empty text yields only the separator.
    Duplicate rows each yield their own pieces, null doc_ids pass through, and other columns are
    ignored.
    """
    merger = make_vectorized_merger(vocabulary.merges)

    def tokenize_chunk(texts: pa.Array) -> pa.Array:
        return _cut(vocabulary.encode(texts, merger), separator, capacity)

    pieces = map_texts(tokenize_chunk, "text", _PIECES_SCHEMA, CHUNK_BYTES)
    exploded = documents.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "content")
    )
    return exploded.select("doc_id", "piece", "content.*")


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled without gaps. The result is independent of row order
    and partitioning, and duplicate rows each get their own slot. Other columns pass through, so
    omit ``ids`` if only the assignments are needed. Lengths must be between 1 and ``capacity``.
    """
    key = F.struct("doc_id", "piece")
    namespace = ColumnNamespace(
        pieces, length=F.coalesce("length", F.lit(0)).cast("long"), key=key
    )
    df = materialize(namespace.rows)
    # Bound the collect to one row per valid length, plus an underflow and an overflow bucket.
    clamped_length = F.expr(f"least(greatest(length, 0), {capacity + 1})")
    histogram = dict(df.groupBy(clamped_length).count().collect())
    slots = create_small_df(
        pieces.sparkSession,
        _slot_runs(plan_layouts(histogram, capacity)),
        StructType([StructField(name, LongType()) for name in _SLOT_COLUMNS]),
    )
    with_slots = (
        _rank_within_length(df, histogram, capacity)
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    return namespace.result(
        with_slots,
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV each"),
        offset=F.expr("first_offset + (rank - first_rank) % each * length"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ids and its pieces' doc_ids and offsets in order."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _cut(encoded: RaggedArray, separator: int, capacity: int) -> pa.Array:
    ids = np.insert(encoded.values, encoded.offsets[1:], separator).astype(
        "<i4", copy=False
    )
    num_full_pieces, remainders = np.divmod(encoded.lengths, capacity)
    doc_offsets = counts_to_offsets(num_full_pieces + 1)
    lengths = np.full(doc_offsets[-1], capacity)
    lengths[doc_offsets[:-1]] = remainders + 1
    pieces = RaggedArray.of_lengths(ids, lengths)
    starts = pieces.offsets[:-1] - np.repeat(
        pieces.offsets[doc_offsets[:-1]], num_full_pieces + 1
    )
    checksums = [zlib.crc32(piece) for piece in np.split(ids, pieces.offsets[1:-1])]
    rows = pa.StructArray.from_arrays(
        [starts, lengths, checksums, pieces.to_arrow()],
        ["start", "length", "ids_crc32", "ids"],
    )
    return pa.ListArray.from_arrays(doc_offsets.astype(np.int32), rows)


def _rank_within_length(
    df: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` per length: the rank in a salted group plus that group's offset."""
    salt_counts = [
        math.isqrt(histogram.get(length, 1)) for length in range(capacity + 1)
    ]
    num_salts = F.expr(f"array({', '.join(map(str, salt_counts))})[length]")
    salted = df.withColumn("salt", F.pmod(F.xxhash64("key"), num_salts))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - F.col("count")).alias("earlier"))
    )
    rank_in_group = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("key")) - 1
    )
    joined = salted.join(hint_shuffle_join(group_offsets), ["length", "salt"])
    return joined.withColumn("rank", F.col("earlier") + rank_in_group)


def _slot_runs(layouts: list[Layout]) -> list[tuple[int, ...]]:
    """Return one row of ``_SLOT_COLUMNS`` per layout and piece length."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for piece_counts, num_sequences in layouts:
        offset = 0
        for length, per_sequence in piece_counts.items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            runs.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    return runs
