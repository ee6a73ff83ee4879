"""Each trip job on Spark against its DuckDB statement over the same Parquet files."""

import os

import pytest

from strata.plans import trip_jobs as J
from strata.plans.trip_sql import ORACLES
from tests.conftest import data_root
from tests.oracle_compare import compare, duck

JOBS = {
    "table_shape": J.table_shape, "numeric_summary": J.numeric_summary, "skew_kurtosis": J.skew_kurtosis,
    "correlation_matrix": J.correlation_matrix, "high_correlations": J.high_correlations,
    "iqr_outliers": J.iqr_outliers, "box_stats": J.box_stats, "top_values": J.top_values,
    "volume_by_hour": J.volume_by_hour, "volume_by_weekday": J.volume_by_weekday,
    "busiest_hours": J.busiest_hours, "trimmed_histogram": J.trimmed_histogram, "rule_audit": J.rule_audit,
    "duplicate_count": J.duplicate_count, "cleaning_totals": J.cleaning_totals, "cap_report": J.cap_report,
    "nonzero_report": J.nonzero_report, "null_report": J.null_report, "clean_trips": J.clean_trips,
    "clean_trips_inline": J.clean_trips_inline, "describe_cleaned": J.describe_cleaned,
    "cleaning_histograms": J.cleaning_histograms, "log_skew_report": J.log_skew_report,
    "licensee_box_stats": J.licensee_box_stats, "engineer_features": J.engineer_features,
    "engineered_features_all": J.engineered_features_all, "feature_rates": J.feature_rates,
    "sample_trips": J.sample_trips, "scale_features": J.scale_features, "scaler_params": J.scaler_params,
    "scaling_check": J.scaling_check, "reference_check": J.reference_check,
    "base_license_check": J.base_license_check, "trips_under_way": J.trips_under_way,
    "zone_wait_times": J.zone_wait_times, "lineitem_numeric_summary": J.lineitem_numeric_summary,
    "orders_weekday_volume": J.orders_weekday_volume, "lineitem_skew_correlation": J.lineitem_skew_correlation,
}

# Reports rounded to a fixed number of decimals may differ by one unit in the
# last place where an interpolated value lies on a rounding boundary.
ROUNDED = {"describe_cleaned": 0.0100001, "scaling_check": 0.0001001}


def test_every_statement_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = JOBS[name](spark, data_dir)
    cur = duck(data_dir).execute(ORACLES[name])
    want = cur.fetchall()
    assert got.columns == [c[0] for c in cur.description]
    problems = compare(got.collect(), want, got.columns, abs_=ROUNDED.get(name, 1e-7))
    assert not problems, problems
