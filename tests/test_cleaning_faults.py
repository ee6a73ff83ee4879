"""Injected faults on built trip rows, and the cleaning variants' different null handling."""

import datetime as dt

from strata.plans import trips as T
from strata.sources.store import StageStore
from strata.sources.tables import TRIP_SCHEMA


def trip(i, **over):
    """A made-up valid trip record; keyword arguments override columns."""
    start = dt.datetime(2022, 1, 3, 8, 0) + dt.timedelta(minutes=7 * i)
    row = {
        "trip_id": i, "hvfhs_license_num": "HV0003" if i % 3 else "HV0005", "dispatching_base_num": "B90001",
        "originating_base_num": "B90001", "request_datetime": start, "on_scene_datetime": start,
        "pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(minutes=5 + i % 40),
        "PULocationID": 1 + i % 200, "DOLocationID": 2 + i % 200, "trip_miles": 0.5 + (i % 50) * 0.4,
        "trip_time": 300, "base_passenger_fare": 5.0 + (i % 60), "tolls": 0.0, "bcf": 0.3, "sales_tax": 0.8,
        "congestion_surcharge": 2.75 if i % 2 else 0.0, "airport_fee": 0.0, "tips": 2.0 if i % 4 == 0 else 0.0,
        "driver_pay": 4.0 + (i % 30), "shared_request_flag": "N", "shared_match_flag": "N",
        "access_a_ride_flag": " ", "wav_request_flag": "N", "wav_match_flag": "N",
    }
    row.update(over)
    return tuple(row[c] for c, _ in TRIP_SCHEMA)


def trips(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in TRIP_SCHEMA))


def ids(df):
    return {r.trip_id for r in df.select("trip_id").collect()}


def test_faults_are_removed(spark):
    rows = [trip(i) for i in range(300)]
    rows[10] = trip(10, base_passenger_fare=-50.0)
    rows[11] = trip(11, driver_pay=-20.0)
    rows[12] = trip(12, trip_miles=0.0)
    start = rows[13][6]
    rows[13] = trip(13, dropoff_datetime=start + dt.timedelta(seconds=30))
    rows.append(trip(0, trip_id=1000))
    rows[20] = trip(20, trip_miles=99999.0)
    res = T.clean_trips(trips(spark, rows))
    kept = ids(res.cleaned)
    assert not {10, 11, 12, 13, 1000} & kept and 0 in kept
    assert res.cleaned.agg({"trip_miles": "max"}).first()[0] < 99999.0
    assert "trip_duration_min" in res.cleaned.columns


def test_zero_fare_and_exact_minute_stay(spark):
    rows = [trip(i) for i in range(20)]
    rows[3] = trip(3, base_passenger_fare=0.0)
    rows[4] = trip(4, dropoff_datetime=rows[4][6] + dt.timedelta(seconds=60))
    kept = ids(T.clean_trips(trips(spark, rows)).cleaned)
    assert {3, 4} <= kept


def test_tips_and_tolls_are_not_capped(spark):
    rows = [trip(i, tips=5.0 if i < 50 else 0.0, tolls=15.0 if 100 <= i < 130 else 0.0) for i in range(300)]
    out = T.clean_trips(trips(spark, rows)).cleaned
    assert out.filter("tips = 5.0").count() == 50 and out.filter("tolls = 15.0").count() == 30


def test_variants_treat_nulls_differently(spark):
    rows = [trip(i) for i in range(30)]
    rows[5] = trip(5, airport_fee=None)
    rows[6] = trip(6, base_passenger_fare=None)
    rows[7] = trip(7, base_passenger_fare=float("nan"))
    script = ids(T.clean_trips(trips(spark, rows), "script").cleaned)
    inline = T.clean_trips(trips(spark, rows), "inline").cleaned
    assert not {5, 6, 7} & script
    assert 5 in ids(inline) and not {6, 7} & ids(inline)
    feats = {r.trip_id: r.is_airport_trip for r in T.engineer_features(inline).collect()}
    assert feats[5] == 0


def test_all_tips_give_has_tip(spark):
    rows = [trip(i, tips=5.0) for i in range(40)]
    feats = T.engineer_features(T.clean_trips(trips(spark, rows)).cleaned)
    assert {r.has_tip for r in feats.collect()} == {1}
    assert feats.columns == ["trip_id", "log_trip_miles", "log_base_passenger_fare", "log_trip_duration_min",
                             "is_airport_trip", "is_congestion_zone", "has_tip", "hour_of_day"]


def test_input_is_unchanged(spark):
    df = trips(spark, [trip(i) for i in range(50)])
    before = sorted(df.collect())
    T.clean_trips(df).cleaned.count()
    assert sorted(df.collect()) == before


def test_few_repeated_keys_leave_the_other_trips_in_place(spark, tmp_path):
    rows = [trip(i) for i in range(60)]
    rows += [trip(3, trip_id=900), trip(7, trip_id=-1), trip(8, trip_id=901, trip_miles=None), trip(8, trip_id=902, trip_miles=None)]
    deduped = T.deduplicated(trips(spark, rows), store=StageStore(spark, str(tmp_path)))
    assert sorted(r.trip_id for r in deduped.collect()) == sorted({*range(60), -1, 901} - {7})
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
