"""Expected events per place and hour of the week, learned from whole weeks.

A place with few events says little about each hour of its week. Its own counts
are therefore blended with what its total and the week of all places suggest.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.cleaning import duration_minutes

WEEK = 168


def hourly_counts(events: DataFrame, place: str, time: str, start: datetime, weeks: int) -> DataFrame:
    """``place``, hour (from ``start`` on, up to ``weeks`` weeks later) and n, where anything happened."""
    start_at, end_at = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (start, start + timedelta(weeks=weeks)))
    inside = events.where((F.col(time) >= start_at) & (F.col(time) < end_at)).withColumn("_start", start_at)
    hour = F.floor(duration_minutes("_start", time) / 60).cast("int")
    return inside.groupBy(place, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def fit_demand(events: DataFrame, places: DataFrame, place: str, time: str, until: datetime,
               weeks: int = 3, prior_weeks: float = 4.0) -> DataFrame:
    """``place``, hour (0 to 167 after ``until``), expected and last_week for every row of ``places``.

    Learned from the ``weeks`` weeks before ``until``. The common week counts as
    much as ``prior_weeks`` weeks of a place's own; last_week is what happened 168 hours earlier.
    """
    counts = hourly_counts(events, place, time, until - timedelta(weeks=weeks), weeks)
    last = F.sum(F.when(F.col("hour") >= (weeks - 1) * WEEK, F.col("n")))
    week = counts.groupBy(place, (F.col("hour") % WEEK).alias("hour")).agg(F.sum("n").alias("n"), last.alias("last_week"))
    grid = places.select(place, F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("hour"))
    cells = grid.join(week, [place, "hour"], "left").na.fill(0, ["n", "last_week"])
    of_place, of_hour = (F.sum("n").over(Window.partitionBy(key)) for key in (place, "hour"))
    # Only as many rows as places have hours come together here.
    total = F.sum("of_place").over(Window.partitionBy("hour"))
    cells = cells.withColumns({"of_place": of_place, "of_hour": of_hour}).withColumn("total", total)
    usual = F.coalesce(F.try_divide(F.col("of_place") * F.col("of_hour"), F.col("total")), F.lit(0.0))
    expected = (F.col("n") + usual * (prior_weeks / weeks)) / (weeks + prior_weeks)
    return cells.select(place, "hour", expected.alias("expected"), "last_week")
