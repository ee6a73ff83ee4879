"""Profiles that add up: counts, extremes and mergeable sketches of measures per period.

The sketches of a delivery are made once, when it arrives. Those of any
deliveries and periods merge into the profile of all their records, so old
records are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import null_if_nan

#: Size of the quantile sketches; ranks are off by less than 0.1% of the values in 99 of 100 cases.
RANK_SIZE = 6000
#: The period that stands for all others together.
ALL = "all"


def sketch_measures(df: DataFrame, cols: Sequence[str], period: Column) -> DataFrame:
    """One row per period and measure: records, nulls, extremes, and sketches of its distinct values and ranks.

    NaN counts as null. A null period is a period of its own.
    """
    # Negative zero becomes zero, as they are one value.
    rows = df.select(period.alias("period"), *[
        (null_if_nan(F.col(c).cast("double")) + F.lit(0.0)).alias(f"_{i}") for i, c in enumerate(cols)])
    sums, measures = [F.count(F.lit(1)).alias("records")], []
    for i, c in enumerate(cols):
        v = F.col(f"_{i}")
        parts = {
            "nulls": F.count_if(v.isNull()), "min": F.min(v), "max": F.max(v),
            "values": F.hll_sketch_agg(F.when(v.isNotNull(), F.xxhash64(v))),
            "ranks": F.kll_sketch_agg_double(v, RANK_SIZE),
        }
        sums += [part.alias(f"_{i}_{name}") for name, part in parts.items()]
        measures.append(F.struct(F.lit(c).alias("column_name"), *[F.col(f"_{i}_{name}").alias(name) for name in parts]))
    return rows.groupBy("period").agg(*sums).select("period", "records", F.inline(F.array(*measures)))


def merged_profile(sketches: DataFrame) -> DataFrame:
    """The profile of every period, and of all together, from sketches of any number of deliveries."""
    periods = sketches.withColumn("period", F.explode(F.array("period", F.lit(ALL))))
    merged = periods.groupBy("period", "column_name").agg(
        F.sum("records").alias("records"), F.sum("nulls").alias("nulls"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.hll_union_agg("values").alias("values"), F.kll_merge_agg_double("ranks").alias("ranks"))
    some = F.col("records") > F.col("nulls")

    def quantile(q: float) -> Column:
        return F.when(some, F.kll_sketch_get_quantile_double("ranks", F.lit(q)))

    return merged.select(
        "period", "column_name", "records", "nulls",
        F.when(some, F.hll_sketch_estimate("values")).otherwise(0).alias("distinct_estimate"),
        "min", quantile(0.5).alias("median"), quantile(0.99).alias("p99"), "max")
