"""The forecast beats last week's counts, covers all zones, and knows nothing of later trips."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from strata.operators.demand import fit_demand
from strata.plans import trip_jobs as J
from tests.conftest import data_root


def test_forecast_beats_the_week_before(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = J.demand_forecast(spark, data_dir).toPandas()
    start = datetime(2022, 1, 25)
    kept = J.clean_trips(spark, data_dir).select("trip_id")
    trips = spark.read.parquet(os.path.join(data_dir, "trips.parquet")).join(kept, "trip_id", "left_semi").toPandas()
    counts = trips.groupby(["PULocationID", trips.pickup_datetime.dt.floor("h")]).size().to_dict()
    zones = {r.location_id for r in spark.read.parquet(os.path.join(data_dir, "zones.parquet")).collect()}
    assert len(rows) == len(zones) * 168
    assert set(zip(rows.location_id, rows.hour_start, strict=True)) == {(z, start + timedelta(hours=h)) for z in zones for h in range(168)}
    places = list(zip(rows.location_id, rows.hour_start, strict=True))
    assert list(rows.actual) == [counts.get(place, 0) for place in places]
    before = np.array([counts.get((zone, hour - timedelta(days=7)), 0) for zone, hour in places])
    error, naive = (np.sqrt(np.mean((guess - rows.actual) ** 2)) for guess in (rows.forecast, before))
    assert rows.forecast.min() >= 0
    assert error <= 0.9 * naive


def test_later_events_change_nothing_and_quiet_places_expect_none(spark):
    until = datetime(2022, 1, 22)
    times = [(1, until - timedelta(hours=h)) for h in (1, 169, 337, 5)]
    later = [(1, until + timedelta(hours=h)) for h in range(9)]
    places = spark.createDataFrame([(1,), (2,)], "place int")
    found = [sorted(fit_demand(spark.createDataFrame(t, "place int, at timestamp_ntz"), places, "place", "at", until).collect())
             for t in (times, times + later)]
    assert found[0] == found[1]
    expected = {(r.place, r.hour): r.expected for r in found[0]}
    assert expected[1, 167] == pytest.approx(1)
    assert expected[1, 163] == pytest.approx(1 / 3)
    assert sum(expected.values()) == pytest.approx(4 / 3)
