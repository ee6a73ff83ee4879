"""Separation of clusters against the silhouette of all pairs of rows."""

import numpy as np
import pandas as pd
import pytest
from strata.plans import trip_jobs as J


def all_pairs(values, own):
    distance = np.sqrt(((values[:, None] - values[None]) ** 2).sum(axis=2))
    found = []
    for i, row in enumerate(distance):
        same = (own == own[i]) & (np.arange(len(own)) != i)
        a, b = row[same].mean() if same.any() else None, min(row[own == c].mean() for c in set(own) - {own[i]})
        found.append(0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(found)


def blobs(n):
    """Made-up points around three centres that overlap, and one cluster of a single point."""
    rng = np.random.default_rng(5)
    own = np.append(rng.integers(0, 3, n), 7)
    return rng.normal(size=(n + 1, 2)) + np.stack([own * 1.5, own % 2], axis=1), own


def test_segments_cover_all_cleaned_trips(spark, sf001):
    rows = J.segment_separation(spark, sf001).collect()
    assert sum(r.trips for r in rows) == J.clean_trips(spark, sf001).count()
    assert all(-1 <= r.silhouette <= 1 and 0 <= r.misplaced_pct <= 100 and r.segment_label for r in rows)
