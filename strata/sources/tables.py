"""Parquet tables in, Parquet stages and CSV reports out.

Reading goes through ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan; nothing here materialises data on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw trip record as delivered: 25 columns, in this order and of these types.
TRIP_SCHEMA: list[tuple[str, str]] = [
    ("trip_id", "bigint"),
    ("hvfhs_license_num", "string"),
    ("dispatching_base_num", "string"),
    ("originating_base_num", "string"),
    ("request_datetime", "timestamp_ntz"),
    ("on_scene_datetime", "timestamp_ntz"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("trip_miles", "double"),
    ("trip_time", "bigint"),
    ("base_passenger_fare", "double"),
    ("tolls", "double"),
    ("bcf", "double"),
    ("sales_tax", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("tips", "double"),
    ("driver_pay", "double"),
    ("shared_request_flag", "string"),
    ("shared_match_flag", "string"),
    ("access_a_ride_flag", "string"),
    ("wav_request_flag", "string"),
    ("wav_match_flag", "string"),
]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Hadoop's FileSystem and Path for a path or URI; a path without a scheme is on the default one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's FileSystem, so object stores work too."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def file_signature(spark: SparkSession, path: str) -> str:
    """The path with the number, total size and latest time stamp of its files, on any file system."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return path
    files, number, size, latest = fs.listFiles(hpath, True), 0, 0, 0
    while files.hasNext():
        status = files.next()
        number, size = number + 1, size + status.getLen()
        latest = max(latest, status.getModificationTime())
    return f"{fs.makeQualified(hpath).toString()}:{number}:{size}:{latest}"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet table; a missing path fails before any work."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")
    return spark.read.parquet(path)


def require_columns(df: DataFrame, schema: list[tuple[str, str]], what: str = "input") -> DataFrame:
    """Check names and types, then project exactly ``schema`` in its order.

    Extra columns are ignored; a missing column or one of another type fails
    with the names listed.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c, _ in schema if c not in have]
    if missing:
        raise ValueError(f"{what} lacks columns: {missing}")
    wrong = [
        f"{c} is {have[c].simpleString()}, expected {t}"
        for c, t in schema
        if have[c].simpleString() != t
    ]
    if wrong:
        raise TypeError(f"{what} has columns of another type: {wrong}")
    return df.select(*[c for c, _ in schema])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The raw trip table, checked against ``TRIP_SCHEMA``, every stored record unchanged."""
    return require_columns(read_table(spark, path), TRIP_SCHEMA, what=f"trip table {path}")


def write_stage(df: DataFrame, path: str) -> None:
    """Write a stage's output as Parquet to a new folder."""
    df.write.parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a small report table as one CSV file with a header to a new folder."""
    df.coalesce(1).write.option("header", True).csv(path)


def schema_of(pairs: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in pairs))
