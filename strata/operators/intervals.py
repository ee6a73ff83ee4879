"""How many intervals overlap: peak and mean per key and calendar hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.cleaning import duration_minutes


def overlaps_by_hour(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key`` and hour with an interval: hour_start, started, peak and mean_under_way.

    An interval holds from its start up to, but not including, its end, and
    counts in every hour it touches; those without a length are left out.
    Changes are added up per moment before they are put in order, so a busy
    key sorts moments of one hour, not intervals.
    """
    begins, ends = F.col(start), F.col(end)
    last = ends - F.expr("INTERVAL '0.000001' SECOND")
    first_hour, last_hour = (F.date_trunc("hour", t).cast("timestamp_ntz") for t in (begins, last))
    hour = F.col("hour_start")
    parts = df.where(begins < ends).select(
        key, begins.alias("_start"), ends.alias("_end"), first_hour.alias("_first"),
        F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    parts = parts.withColumns({
        "_from": F.greatest("_start", hour), "_to": F.least("_end", hour + F.expr("INTERVAL 1 HOUR"))})
    parts = parts.withColumn("_minutes", duration_minutes("_from", "_to"))
    none = F.lit(0.0)
    changes = parts.select(key, "hour_start", F.inline(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("change"), (F.col("_first") == hour).cast("int").alias("started"),
                 F.col("_minutes").alias("minutes")),
        F.struct(F.col("_to").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"), none.alias("minutes")))))
    moments = changes.groupBy(key, "hour_start", "at").agg(
        *[F.sum(c).alias(c) for c in ("change", "started", "minutes")])
    upto = Window.partitionBy(key, "hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("_now", F.sum("change").over(upto)).groupBy(key, "hour_start").agg(
        F.sum("started").alias("started"), F.max("_now").alias("peak"), (F.sum("minutes") / 60).alias("mean_under_way"))
