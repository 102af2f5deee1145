"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Return the full text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if reused or nested in lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


class ColumnNamespace:
    """Gives a DataFrame's original columns private aliases to avoid clashes with temporary ones."""

    def __init__(self, df: DataFrame, **inputs: Column):
        self._names = {f"_own_{index}": name for index, name in enumerate(df.columns)}
        self.rows = df.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def result(self, df: DataFrame, **outputs: Column) -> DataFrame:
        """Select the original columns, then ``outputs``, which replace columns of the same name."""
        original_cols = [
            F.col(private_name).alias(name)
            for private_name, name in self._names.items()
            if name.lower() not in outputs
        ]
        return df.select(
            *original_cols, *[value.alias(name) for name, value in outputs.items()]
        )
