"""Stored scaler parameters and clustering models.

Both are small parameter tables (one row per column or per centre), kept as
Parquet so that any later job, on any cluster, reloads them unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table


@dataclass
class ScalerParams:
    """Fitted scaling: per column a method, a centre and a scale.

    Applying (x - center) / scale reproduces the scaled sample. ``passthrough``
    columns are carried unchanged; ``order`` is the column order of the output.
    """

    rows: list[tuple[str, str, float, float]]
    passthrough: list[str] = field(default_factory=list)
    order: list[str] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.rows, "column_name string, method string, center double, scale double"
        )


@dataclass
class ClusterModel:
    """K-Means centres (k x d) in the order of ``features``."""

    centers: np.ndarray
    features: list[str]
    inertia: float | None = None

    @property
    def k(self) -> int:
        return int(self.centers.shape[0])


def save_scaler(spark: SparkSession, params: ScalerParams, path: str) -> None:
    """Store scaler parameters and column groups under ``path``."""
    params.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/params")
    groups = [(c, "passthrough", i) for i, c in enumerate(params.passthrough)]
    groups += [(c, "order", i) for i, c in enumerate(params.order)]
    spark.createDataFrame(groups, "column_name string, grp string, pos int").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/groups")


def load_scaler(spark: SparkSession, path: str) -> ScalerParams:
    """Reload what ``save_scaler`` stored; fails when it is missing."""
    rows = [
        (r.column_name, r.method, float(r.center), float(r.scale))
        for r in read_table(spark, f"{path}/params").orderBy("column_name").collect()
    ]
    groups = read_table(spark, f"{path}/groups").orderBy("grp", "pos").collect()
    return ScalerParams(
        rows=rows,
        passthrough=[g.column_name for g in groups if g.grp == "passthrough"],
        order=[g.column_name for g in groups if g.grp == "order"],
    )


def save_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Store centres, k and feature order under ``path``."""
    centres = [
        (int(i), [float(x) for x in model.centers[i]]) for i in range(model.k)
    ]
    spark.createDataFrame(centres, "cluster int, center array<double>").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/centers")
    meta = [(model.k, list(model.features), model.inertia)]
    spark.createDataFrame(meta, "k int, features array<string>, inertia double").coalesce(
        1
    ).write.mode("overwrite").parquet(f"{path}/meta")


def load_model(spark: SparkSession, path: str, expect_features: list[str] | None = None) -> ClusterModel:
    """Reload a stored model; fails when the stored feature names differ from ``expect_features``."""
    meta = read_table(spark, f"{path}/meta").first()
    rows = read_table(spark, f"{path}/centers").orderBy(F.col("cluster")).collect()
    features = list(meta.features)
    if expect_features is not None and list(expect_features) != features:
        raise ValueError(
            f"stored model features {features} differ from input columns {list(expect_features)}"
        )
    centers = np.array([r.center for r in rows], dtype=np.float64)
    if centers.shape[0] != meta.k:
        raise ValueError(f"stored model has {centers.shape[0]} centres, expected k = {meta.k}")
    return ClusterModel(centers=centers, features=features, inertia=meta.inertia)
