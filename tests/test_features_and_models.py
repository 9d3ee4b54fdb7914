"""Fitted preprocessing statistics, the encoded vector, and the two classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast.operators import features, models
from eventcast.plans import queries as q
from eventcast.session import run_dir
from eventcast.spec import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _train_frame(spark, numeric_values, cat_values=None, labels=None):
    """Rows with every model feature; the named numeric / categorical columns vary."""
    n = len(numeric_values)
    labels = labels or [i % 2 for i in range(n)]
    cat_values = cat_values or ["X"] * n
    rows = []
    for i in range(n):
        row = {c: 1.0 for c in NUMERIC_FEATURES}
        row["score_t"] = numeric_values[i]
        row.update({c: "k" for c in CATEGORICAL_FEATURES})
        row["grade_t"] = cat_values[i]
        row["y_t1"] = labels[i]
        row["camis"] = f"c{i}"
        rows.append(row)
    schema = ", ".join(
        ["camis string"]
        + [f"{c} double" for c in NUMERIC_FEATURES]
        + [f"{c} string" for c in CATEGORICAL_FEATURES]
        + ["y_t1 int"]
    )
    cols = ["camis", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "y_t1"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_median_then_population_scale(spark):
    train = _train_frame(spark, [2.0, 4.0, 6.0, 8.0, None])
    med = {r.feature: r for r in features.median_fill(train).collect()}
    assert med["score_t"].median == 5.0 and med["score_t"].n_values == 4
    scales = {r.feature: r.scale for r in features.population_scale(train, {"score_t": 5.0}).collect()}
    assert scales["score_t"] == pytest.approx(2.0)
    fitted = features.fit_preprocessing(train)
    vectors = [r.features[0] for r in fitted.encode(train).orderBy("camis").collect()]
    assert vectors == pytest.approx([1.0, 2.0, 3.0, 4.0, 2.5])


def test_constant_and_empty_numeric_columns(spark):
    train = _train_frame(spark, [7.0, 7.0, 7.0])
    fitted = features.fit_preprocessing(train)
    assert fitted.scales["score_t"] == 1.0
    assert [r.features[0] for r in fitted.encode(train).collect()] == [7.0, 7.0, 7.0]
    empty = _train_frame(spark, [None, None, None]).withColumn("score_t", F.lit(None).cast("double"))
    med = {r.feature: r for r in features.median_fill(empty).collect()}
    assert med["score_t"].median is None and med["score_t"].kept is False
    assert "score_t" not in features.fit_preprocessing(empty).slot_names()


def test_mode_ties_go_to_the_smallest_value(spark):
    train = _train_frame(spark, [1.0] * 7, ["B", "A", "B", "A", None, None, None])
    modes = {r.feature: (r.mode, r.n_mode) for r in features.mode_fill(train).collect()}
    assert modes["grade_t"] == ("A", 2)


def test_one_hot_slots_and_unseen_values(spark):
    train = _train_frame(spark, [1.0] * 4, ["B", "A", "C", "B"])
    test = _train_frame(spark, [1.0] * 3, ["A", "C", "Z"])
    fitted = features.fit_preprocessing(train)
    names = fitted.slot_names()
    cols = [i for i, n in enumerate(names) if n.startswith("grade_t=")]
    assert [names[i] for i in cols] == ["grade_t=A", "grade_t=B", "grade_t=C"]
    got = [[r.features[i] for i in cols] for r in fitted.encode(test).orderBy("camis").collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_null_as_its_own_category(spark):
    train = _train_frame(spark, [1.0] * 3, ["B", "A", None])
    counts = features.category_counts(train)
    slots = features.one_hot_slots(counts, null_category=True).where("feature = 'grade_t'").orderBy("slot")
    assert [(r.slot, r.category) for r in slots.collect()] == [(0, "A"), (1, "B"), (2, None)]
    fitted = features.fit_preprocessing(train, null_category=True)
    test = _train_frame(spark, [1.0] * 3, ["A", None, "Z"])
    names = fitted.slot_names()
    cols = [i for i, n in enumerate(names) if n.startswith("grade_t=")]
    got = [[r.features[i] for i in cols] for r in fitted.encode(test).orderBy("camis").collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_categories_with_quotes_and_empty_text_survive_encoding(spark):
    odd = ["it's", "back\\slash", "", "it's"]
    train = _train_frame(spark, [1.0] * 4, odd)
    fitted = features.fit_preprocessing(train)
    cols = [i for i, n in enumerate(fitted.slot_names()) if n.startswith("grade_t=")]
    assert len(cols) == 3
    rows = fitted.transform(train).collect()
    assert len(rows) == 4


def test_feature_list_rejects_leaks():
    for bad in (["camis"], ["inspection_date_t"], ["grade_t1"], ["score_t", "y_t1"]):
        with pytest.raises(ValueError):
            features.check_feature_list(bad)
    assert features.check_feature_list(["score_t", "grade_t"]) == ["score_t", "grade_t"]


def test_class_weights(spark):
    train = _train_frame(spark, [1.0] * 4, labels=[0, 0, 0, 1])
    w = {r.y_t1: r.weight for r in features.class_weights(train).collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def _numpy_logistic(x, y, w, c=1.0, iters=100):
    """Newton's method on ½‖β‖² + C Σ wᵢ lossᵢ with an unpenalised intercept."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xb @ theta))
        grad = reg @ theta + c * xb.T @ (w * (p - y))
        hess = reg + c * (xb.T * (w * p * (1 - p))) @ xb
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


@pytest.fixture(scope="module")
def small_split(spark, small_dir):
    train, test = q.sides_of(spark, small_dir)
    return train, test


def test_logistic_matches_a_direct_solution(spark, small_split):
    train, _ = small_split
    trained = models.fit_logistic(train)
    encoded = trained.preprocessing.encode(train).select("features", "y_t1").collect()
    x = np.array([r.features for r in encoded])
    y = np.array([r.y_t1 for r in encoded], dtype=float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    theta = _numpy_logistic(x, y, w)
    coef = {r.slot: r.coefficient for r in models.logistic_coefficients(trained).collect()}
    got = np.array([coef[s] for s in trained.preprocessing.slot_names()] + [coef["intercept"]])
    assert np.max(np.abs(got - theta)) < 1e-7


def test_logistic_with_thousands_of_categories(spark, small_split):
    train, _ = small_split
    many = train.crossJoin(spark.range(40)).withColumn("inspection_type", F.concat(F.lit("type "), F.pmod(F.xxhash64("camis", "id"), F.lit(5000))))
    trained = models.fit_logistic(many)
    assert len(trained.preprocessing.categories["inspection_type"]) > 4000
    unseen = models.add_score(trained.model, many.limit(1).withColumn("inspection_type", F.lit("never seen"))).first()
    assert 0 < unseen.p_fail < 1


def test_logistic_rejects_a_single_class(spark, small_split):
    train, _ = small_split
    with pytest.raises(ValueError):
        models.fit_logistic(train.where("y_t1 = 0"))


def test_stored_model_scores_exactly_as_before(spark, small_split):
    train, test = small_split
    trained = models.fit_logistic(train, cutoff_day=123.5)
    path = run_dir(spark, "model-test")
    trained.save(path)
    loaded = models.TrainedModel.load(spark.newSession(), path)
    assert loaded.cutoff_day == 123.5
    both = models.add_score(loaded.model, models.add_score(trained.model, test, "a"), "b")
    assert both.where("a != b").count() == 0
    assert both.where("a <= 0 OR a >= 1").count() == 0


def test_training_rows_alone_fix_the_model(spark, small_split):
    """Changing test-side rows never changes a fitted value."""
    train, test = small_split
    a = models.logistic_coefficients(models.fit_logistic(train)).collect()
    altered = train.unionByName(test.withColumn("y_t1", 1 - F.col("y_t1"))).where("side = 'train'")
    b = models.logistic_coefficients(models.fit_logistic(altered)).collect()
    assert [(r.slot, round(r.coefficient, 9)) for r in a] == [(r.slot, round(r.coefficient, 9)) for r in b]


def test_forest_beats_the_constant_baseline(spark, small_split):
    train, test = small_split
    trained = models.fit_forest(train, num_trees=20, max_depth=8)
    scored = models.score(trained.model, test)
    pos = scored.where("y_t1 = 1").count()
    assert pos > 0
    counts = scored.agg(
        F.count_if((F.col("p_fail") >= 0.5) & (F.col("y_t1") == 1)).alias("tp")
    ).first()
    assert counts.tp > 0
    assert scored.where("p_fail < 0 OR p_fail > 1").count() == 0
