"""Leaf-wise boosted trees against a search over all splits of all leaves."""

import numpy as np
import pytest

from mandicast.operators.boosting import BoostedTrees, LeafwiseParams, fit_leafwise

INPUTS = ["a", "b", "c"]


def made_up_rows(n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (n, 3)).astype(float)
    return x, 50 + 10 * (x[:, 0] > 5) * x[:, 1] + rng.normal(0, 2, n)


def slow_forecast(x, y, rounds, step, max_leaves, max_depth, min_rows):
    """Grow each tree one split at a time, trying every split of every leaf."""
    forecast, errors = np.full(len(y), y.mean()), []
    for _ in range(rounds):
        rest = y - forecast
        errors.append(np.mean(rest**2))
        leaves = [(np.arange(len(y)), 0)]
        while len(leaves) < max_leaves:
            best = (1e-9, None, None, None)
            for i, (rows, depth) in enumerate(leaves):
                for f in range(x.shape[1]) if depth < max_depth else ():
                    for cut in np.unique(x[rows, f])[:-1]:
                        left = x[rows, f] <= cut
                        if min(left.sum(), (~left).sum()) < min_rows:
                            continue
                        r = rest[rows]
                        gain = np.sum((r - r.mean()) ** 2) - sum(np.sum((r[s] - r[s].mean()) ** 2) for s in (left, ~left))
                        if gain > best[0] + 1e-9:
                            best = (gain, i, rows[left], rows[~left])
            if best[1] is None:
                break
            depth = leaves.pop(best[1])[1]
            leaves += [(best[2], depth + 1), (best[3], depth + 1)]
        for rows, _ in leaves:
            forecast[rows] += step * rest[rows].mean()
    return forecast, errors


@pytest.fixture(scope="module")
def train(spark):
    x, y = made_up_rows()
    rows = [(i, *map(float, row), float(label)) for i, (row, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id int, a double, b double, c double, y double")


@pytest.mark.parametrize("max_leaves, max_depth", [(7, 6), (31, 2)])
def test_forecasts_match_a_search_over_all_splits(train, max_leaves, max_depth):
    params = LeafwiseParams(rounds=6, step_size=0.3, max_leaves=max_leaves, max_depth=max_depth)
    errors = []
    model = fit_leafwise(train, INPUTS, "y", ["id"], params, rows_per_partition=150, on_round=errors.append)
    expected, slow_errors = slow_forecast(*made_up_rows(), 6, 0.3, max_leaves, max_depth, 20)
    found = {r.id: r.p for r in train.select("id", model.forecast().alias("p")).collect()}
    assert np.allclose([found[i] for i in range(len(expected))], expected)
    assert np.allclose(errors, slow_errors) and errors == sorted(errors, reverse=True)
    assert model.nodes[model.nodes["feature"].isna()].groupby("tree").size().max() <= max_leaves


def test_saved_model_forecasts_the_same(spark, train, scratch):
    model = fit_leafwise(train, INPUTS, "y", ["id"], LeafwiseParams(rounds=3))
    model.save(spark, f"{scratch}/model")
    again = BoostedTrees.load(spark, f"{scratch}/model", INPUTS)
    x, _ = made_up_rows(seed=4)
    assert (again.predict(x) == model.predict(x)).all()
    assert sum(again.split_counts().values()) == again.nodes["feature"].notna().sum()
    holed = train.selectExpr("id", "CASE WHEN id > 5 THEN a END AS a", "b", "c")
    assert holed.where(again.forecast().isNull()).count() == 6


def test_constant_labels_and_few_rows(spark, train):
    flat = fit_leafwise(train.selectExpr("id", "a", "b", "c", "7D AS y"), INPUTS, "y", ["id"], LeafwiseParams(rounds=2))
    assert set(flat.predict(made_up_rows()[0])) == {7.0}
    few = fit_leafwise(train.limit(3), INPUTS, "y", ["id"], LeafwiseParams(rounds=2))
    assert len(set(few.predict(made_up_rows()[0]))) == 1
    with pytest.raises(ValueError):
        fit_leafwise(train.limit(0), INPUTS, "y", ["id"])


def test_rounds_over_few_rows_need_no_jobs_of_their_own(spark, train):
    spark.sparkContext.setJobGroup("few-rows", "boosting over few rows")
    try:
        fit_leafwise(train, INPUTS, "y", ["id"], LeafwiseParams(rounds=60))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-rows")) < 30


def test_errors_by_round_are_those_of_the_forecasts(train):
    model = fit_leafwise(train, INPUTS, "y", ["id"], LeafwiseParams(rounds=4))
    x, y = made_up_rows()
    errors = model.errors_by_round(train, "y")
    assert len(errors) == 4 and errors[-1] == pytest.approx(np.abs(y - model.predict(x)).mean())
