"""The forest against a tree grower written out node by node, and its behaviour on whole tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventcast.operators import forest, models
from eventcast.operators.logistic import Layout
from eventcast.plans import queries as q
from eventcast.session import run_dir

LAYOUT = Layout(("a", "b"), (("c", 3), ("d", 2)))


def plain_tree(x, codes, ok, fail, tree, seed, tries, max_depth=None):
    """Nodes as (node, slot, threshold, child, p_fail), breadth first, looking at every split of every input tried."""
    columns = [x[:, 0], x[:, 1], *((codes[0] == k) * 1.0 for k in range(3)), *((codes[1] == k) * 1.0 for k in range(2))]
    weights = [(ok.sum() + fail.sum()) / (2 * max(1, n)) for n in (ok.sum(), fail.sum())]

    def side(rows):
        a, b = ok[rows].sum() * weights[0], fail[rows].sum() * weights[1]
        return (a * a + b * b) / (a + b), b / (a + b)

    queue, nodes, after = [(np.arange(len(x)), 0)], [], 1
    while queue:
        rows, depth = queue.pop(0)
        node, best = len(nodes), None
        if ok[rows].any() and fail[rows].any() and (max_depth is None or depth < max_depth):
            changing = [s for s, c in enumerate(columns) if len(set(c[rows])) > 1]
            for slot in sorted(sorted(changing, key=lambda s: int(forest.mixed(seed, tree, node, s)))[:tries]):
                values = sorted(set(columns[slot][rows]))
                for low, high in zip(values, values[1:]):
                    limit = low + (high - low) / 2
                    limit = limit if low <= limit < high else low
                    left = rows[columns[slot][rows] <= limit]
                    right = rows[columns[slot][rows] > limit]
                    score = side(left)[0] + side(right)[0]
                    if best is None or score > best[0]:
                        best = score, slot, limit, left, right
        if best:
            nodes.append((node, best[1], best[2], after, side(rows)[1]))
            queue += [(best[3], depth + 1), (best[4], depth + 1)]
            after += 2
        else:
            nodes.append((node, -1, None, -1, side(rows)[1]))
    return nodes


@pytest.mark.parametrize("seed,max_depth", [(1, None), (2, None), (3, 4), (4, None)])
def test_trees_equal_the_plain_grower(seed, max_depth):
    rng = np.random.default_rng(seed)
    n = 300
    x = np.column_stack([rng.integers(0, 8, n), np.round(rng.normal(size=n), 1)]).astype(float)
    x[:3, 1] = math.inf
    codes = [rng.integers(0, 4, n), rng.integers(0, 2, n)]  # the highest number of the first stands for an unseen value
    label, times = rng.random(n) < 0.3, rng.integers(1, 4, n)
    ok, fail = times * ~label, times * label
    grower = forest.Grower(LAYOUT, seed, max_depth)
    got = grower.grow(forest.Sample(x, codes, ok, fail), tree=7)
    expected = plain_tree(x, codes, ok, fail, 7, seed, grower.tries, max_depth)
    assert len(got) == len(expected) > 10
    for r, (node, slot, limit, child, p) in zip(got.itertuples(), expected):
        assert (r.node, r.slot, r.child) == (node, slot, child) and r.p_fail == pytest.approx(p, abs=1e-12)
        assert limit is None or r.threshold == limit


@pytest.fixture(scope="module")
def staircase(spark):
    """A label that changes with every step of one number: only a tree as deep as there are steps to halve fits it."""
    rows = [(i, float(i), 0.0, float(i % 4), 1.0, i % 2) for i in range(600)]
    return spark.createDataFrame(rows, "id int, a double, b double, c double, d double, y int")


def fitted(df, **options):
    return forest.fit_trees(df, LAYOUT.numbers, dict(LAYOUT.slots), "y", ["id"], **options)


def test_depth_is_unbounded_and_every_leaf_is_pure(staircase):
    nodes = fitted(staircase.withColumn("c", F.lit(0.0)), num_trees=12).toPandas()
    leaves = nodes[nodes["slot"].isna()]
    assert nodes["tree"].nunique() == 12 and leaves["p_fail"].isin([0.0, 1.0]).all() and nodes["depth"].max() > 8
    drawn = nodes[nodes["node"] == 0]["n_rows"]
    assert abs(drawn.mean() - 600) < 40 and drawn.nunique() > 5
    assert fitted(staircase, num_trees=12, max_depth=3).agg(F.max("depth")).first()[0] == 3


def test_samples_are_bounded_and_the_same_under_any_partitioning(staircase):
    def rows(df):
        return df.orderBy("tree", "node").toPandas()

    one, other = (rows(fitted(df, num_trees=25, sample_rows=50)) for df in (staircase, staircase.repartition(7, "c")))
    pd.testing.assert_frame_equal(one, other)
    assert 35 < one[one["node"] == 0]["n_rows"].mean() < 65


def test_scores_follow_the_nodes_and_survive_storage(spark, small_dir):
    train, test = q.sides_of(spark, small_dir)
    trained = models.fit_forest(train, num_trees=15)
    path = run_dir(spark, "forest-test")
    trained.save(path)
    loaded = models.TrainedModel.load(spark, path)
    both = models.add_score(loaded.model, models.add_score(trained.model, test, "a"), "b")
    rows = both.collect()
    assert all(r.a == r.b for r in rows)
    nodes = {(r.tree, r.node): r for r in trained.model.nodes.collect()}
    encoded = {(r.camis, r.inspection_date_t): r.features for r in trained.preprocessing.encode(test).collect()}
    for r in rows[:40]:
        total = 0.0
        for tree in range(15):
            node = nodes[tree, 0]
            while node.slot is not None:
                node = nodes[tree, node.child + (encoded[r.camis, r.inspection_date_t][node.slot] > node.threshold)]
            total += node.p_fail
        assert r.a == pytest.approx(total / 15, abs=1e-12)
    importance = forest.importances(trained.model.nodes).toPandas()["importance"]
    assert importance.sum() == pytest.approx(1.0) and (importance >= 0).all()
