"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def params_row(df: DataFrame) -> dict:
    """Run a one-row aggregate and return it as a dict.

    Used where a fitted parameter (a cap, a mean, a bound) must become a
    literal in a later projection: the aggregate is computed on the executors
    with partial aggregation and only the single result row reaches the driver.
    """
    row = df.first()
    return {} if row is None else row.asDict()


def long_form(df: DataFrame, cols: Sequence[str], name: str = "column_name",
              value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (keep..., name, value) rows, values cast to double."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols]
    )
    return df.select(*keep, F.inline(pairs))


def rows_of_structs(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn one wide aggregate row into one output row per struct, in order."""
    return df.select(F.inline(F.array(*structs)))


def order_index(names: Sequence[str], col: str = "column_name") -> Column:
    """Position of ``col`` in ``names``, for a stable output order."""
    expr = F.lit(len(names))
    for i, n in reversed(list(enumerate(names))):
        expr = F.when(F.col(col) == F.lit(n), F.lit(i)).otherwise(expr)
    return expr
