"""The segment comparison of two periods, and stored stages that outlive a rerun."""

from itertools import combinations

import numpy as np
import pytest
from strata.operators.evaluation import with_rand_index
from strata.plans import trip_jobs as J
from strata.sources.store import StageStore


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_rand_index_equals_a_count_of_all_pairs(spark, kinds):
    draw = np.random.default_rng(kinds)
    a = draw.integers(0, kinds, 60)
    b = np.where(draw.random(60) < 0.7, a, draw.integers(0, 3, 60))
    same_a, same_b = ([bool(x[i] == x[j]) for i, j in combinations(range(60), 2)] for x in (a, b))
    both, total = sum(p and q for p, q in zip(same_a, same_b, strict=True)), len(same_a)
    chance = sum(same_a) * sum(same_b) / total
    expected = (both - chance) / ((sum(same_a) + sum(same_b)) / 2 - chance)
    rows = spark.createDataFrame([(int(x), int(y)) for x, y in zip(a, b, strict=True)], "a int, b int")
    found = with_rand_index(rows.groupBy("a", "b").count(), "a", "b", "count").collect()
    assert {round(r.ari, 9) for r in found} == {round(expected, 9)}


def test_equal_labellings_have_index_one(spark):
    for rows in ([(0, 5, 9)], [(0, 1, 4), (1, 0, 6)]):
        found = with_rand_index(spark.createDataFrame(rows, "a int, b int, n long"), "a", "b", "n").collect()
        assert [r.ari for r in found] == [1.0] * len(rows)


def test_segments_of_two_periods(spark, sf001):
    found = J.segment_stability(spark, sf001, restarts=3).collect()
    assert sum(r.trips for r in found) == J.clean_trips(spark, sf001).count()
    assert len({(r.ari, r.inertia_earlier, r.inertia_later) for r in found}) == 1
    assert -0.5 < found[0].ari <= 1 and found[0].inertia_earlier > 0
    with pytest.raises(ValueError, match="later period"):
        J.segment_stability(spark, sf001, later_from="2023-01-01")


def test_results_from_before_a_rerun_stay_readable(spark, sf001):
    before = J.clean_trips(spark, sf001)
    after = J.clean_trips(spark, sf001)
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_a_version_counts_only_when_it_is_complete(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    assert not store.has("numbers")
    store.write("numbers", spark.range(3))
    with pytest.raises(RuntimeError), store.new("numbers") as folder:
        spark.range(9).write.parquet(folder)
        raise RuntimeError("stopped half-way")
    assert spark.read.parquet(store.path("numbers")).count() == 3
    store.write("numbers", spark.range(5))
    assert spark.read.parquet(store.path("numbers")).count() == 5
