"""Constants of the ride-hailing trip segmentation, kept apart from the generic operators."""

from __future__ import annotations

from strata.operators.cleaning import Rule
from strata.operators.evaluation import SegmentRule

ID = "trip_id"
PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
DURATION = "trip_duration_min"

# Raw columns dropped at cleaning: high-null, redundant or not useful for clustering.
RAW_DROP = [
    "originating_base_num",
    "on_scene_datetime",
    "dispatching_base_num",
    "request_datetime",
    "shared_request_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "PULocationID",
    "DOLocationID",
]

# Fee and pay columns dropped before feature building (highly correlated with the fare).
FEATURE_DROP = ["bcf", "sales_tax", "driver_pay", "trip_time"]

# Cleaning rules, in order: a row is removed when the condition holds.
RULES = [
    Rule(1, "base_passenger_fare", "<", 0.0),
    Rule(2, "driver_pay", "<", 0.0),
    Rule(3, "trip_miles", "<=", 0.0),
    Rule(4, DURATION, "<=", 0.0),
    Rule(5, DURATION, "<", 1.0),
    Rule(6, "tips", "<", 0.0),
    Rule(7, "tolls", "<", 0.0),
]

# A repeated record has the same pickup, drop-off, miles and fare.
DEDUPE_KEY = [PICKUP, DROPOFF, "trip_miles", "base_passenger_fare"]

# Measures clipped from above at their 99.5th percentile; tips and tolls are never capped.
CAPPED = ["trip_miles", "base_passenger_fare", "driver_pay", DURATION]
CAP_Q = 0.995
NONZERO = ["tips", "tolls"]

# Column order of the cleaned table.
CLEANED_COLUMNS = [
    ID, "hvfhs_license_num", PICKUP, DROPOFF, "trip_miles", "trip_time", "base_passenger_fare", "tolls",
    "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay",
    "shared_match_flag", "wav_match_flag", DURATION,
]

LOG_COLS = ["trip_miles", "base_passenger_fare", DURATION]
POSITIVE_FLAGS = {
    "tips": "has_tip",
    "tolls": "has_tolls",
    "congestion_surcharge": "is_congestion_zone",
    "airport_fee": "is_airport_trip",
}
EQUALITY_FLAGS = {
    "hvfhs_license_num": ("is_uber", "HV0003"),
    "shared_match_flag": ("is_shared", "Y"),
    "wav_match_flag": ("is_wav", "Y"),
}
PEAK_MORNING = (7, 9)
PEAK_EVENING = (17, 20)

# The seven clustering features, in their fixed order.
FEATURES = [
    "log_trip_miles",
    "log_base_passenger_fare",
    "log_trip_duration_min",
    "is_airport_trip",
    "is_congestion_zone",
    "has_tip",
    "hour_of_day",
]

# All fifteen engineered features, for inspection.
ALL_FEATURES = [
    "log_trip_miles", "log_base_passenger_fare", "log_trip_duration_min", "has_tip", "has_tolls",
    "is_congestion_zone", "is_airport_trip", "is_uber", "is_shared", "is_wav", "hour_of_day",
    "day_of_week", "is_weekend", "is_peak_morning", "is_peak_evening",
]
RATE_FLAGS = [
    "has_tip", "has_tolls", "is_congestion_zone", "is_airport_trip", "is_uber", "is_shared", "is_wav",
    "is_weekend", "is_peak_morning", "is_peak_evening",
]

# Scaling groups.
STANDARD = ["log_trip_miles", "log_base_passenger_fare", "log_trip_duration_min"]
MINMAX = ["hour_of_day"]
PASSTHROUGH = ["is_airport_trip", "is_congestion_zone", "has_tip"]

SEED = 42
SAMPLE_N = 300_000
SILHOUETTE_N = 20_000
FINAL_K = 7
FINAL_RESTARTS = 20
SWEEP_KS = list(range(2, 11))
SWEEP_RESTARTS = 10
BALANCE_THRESHOLD = 0.3

# Profiled columns of the raw table.
PROFILE_NUMERIC = [
    "trip_miles", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
    "airport_fee", "tips", "driver_pay", DURATION,
]
PROFILE_CATEGORICAL = [
    "hvfhs_license_num", "dispatching_base_num", "shared_request_flag", "shared_match_flag",
    "access_a_ride_flag", "wav_request_flag", "wav_match_flag",
]
DESCRIBE_COLS = [
    "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
    "congestion_surcharge", "airport_fee", "tips", "driver_pay", DURATION,
]
CLEANED_HISTOGRAM_COLS = [
    "trip_miles", "base_passenger_fare", DURATION, "tips", "tolls", "congestion_surcharge",
    "airport_fee", "driver_pay",
]
HIST_BINS = 60

# Segment profile: the three measures back in original units, three flags and the hour.
PROFILE_COLS = ["trip_miles", "base_passenger_fare", DURATION, "is_airport_trip", "is_congestion_zone",
                "has_tip", "hour_of_day"]
NORMALIZED_COLS = ["trip_miles_mean", "base_passenger_fare_mean", "trip_duration_min_mean",
                   "is_airport_trip_mean", "is_congestion_zone_mean", "has_tip_mean"]
BACK_TRANSFORM = {
    "log_trip_miles": "trip_miles",
    "log_base_passenger_fare": "base_passenger_fare",
    "log_trip_duration_min": DURATION,
}

# Segment names, first matching rule wins, on each cluster's mean values.
SEGMENT_RULES = [
    SegmentRule("Airport Fee Trips (Long-Haul)", (("is_airport_trip_mean", ">", 0.3),)),
    SegmentRule("Cross-Borough Long", (("trip_miles_mean", ">", 6.0),)),
    SegmentRule("Congestion Zone Short", (("is_congestion_zone_mean", ">=", 0.99), ("trip_miles_mean", "<", 3.0))),
    SegmentRule("Congestion Zone Mid", (("is_congestion_zone_mean", ">=", 0.99), ("trip_miles_mean", ">=", 3.0))),
    SegmentRule("Non-Zone Mid-Distance", (("is_congestion_zone_mean", "<", 0.05), ("trip_miles_mean", ">", 3.0))),
    SegmentRule("Non-Zone Short", (("is_congestion_zone_mean", "<", 0.05), ("trip_miles_mean", "<=", 3.0))),
    SegmentRule("Minimum Fare Micro-Trip", (("base_passenger_fare_mean", "<", 10.0),)),
]
DEFAULT_SEGMENT = "Unclassified"
