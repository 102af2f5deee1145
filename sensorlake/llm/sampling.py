"""Bounded-size sampling for model fitting."""

from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def bottom_k_sample(df: DataFrame, k: int) -> list[Row]:
    """Return, in order, the ``k`` distinct rows with the lowest ``draw`` (a hash, treated as unsigned).

    A plain top-k would fetch ``k`` rows from every task. To avoid that, the hashes are first counted
    by bit length, giving a cutoff that filters the input down to about ``2 * k`` rows.
    """
    bit_length = F.length(F.bin("draw"))
    counts = sorted(df.select("draw").distinct().groupBy(bit_length).count().collect())
    running_totals = accumulate(count for _, count in counts)
    max_bits = next(
        (bits for (bits, _), total in zip(counts, running_totals) if total >= k), 64
    )
    return (
        df.where(bit_length <= max_bits)
        .distinct()
        .orderBy(bit_length, "draw", *df.columns)
        .take(k)
    )
