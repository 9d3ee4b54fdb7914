"""Thresholded metrics, reports and baselines on small hand-checked inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventcast.operators import baselines, metrics

SCORES = [(1, 0.9), (1, 0.7), (1, 0.5), (1, 0.2), (0, 0.6), (0, 0.5), (0, 0.3), (0, 0.1), (0, 0.0)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(f"k{i}", None, y, p) for i, (y, p) in enumerate(SCORES)]
    return spark.createDataFrame(rows, "camis string, inspection_date_t date, y_t1 int, p_fail double")


def test_sweep_keeps_order_and_repeats(scored):
    rows = metrics.threshold_sweep(scored, [0.0, 0.5, 0.7, 1.0, 0.5]).orderBy("position").collect()
    got = [(r.threshold, r.tp, r.fp, r.fn, r.tn) for r in rows]
    assert got == [
        (0.0, 4, 5, 0, 0),
        (0.5, 3, 2, 1, 3),
        (0.7, 2, 0, 2, 5),
        (1.0, 0, 0, 4, 5),
        (0.5, 3, 2, 1, 3),
    ]
    assert rows[0].precision_fail == pytest.approx(4 / 9)
    assert rows[0].f1_fail == pytest.approx(8 / 13)
    assert rows[3].precision_fail == 0.0 and rows[3].f1_fail == 0.0


def test_best_threshold_first_listed_wins_ties(scored):
    best = metrics.best_threshold(metrics.threshold_sweep(scored, [0.7, 0.5])).first()
    assert (best.position, best.threshold) == (0, 0.7)
    best = metrics.best_threshold(metrics.threshold_sweep(scored, [0.5, 0.7])).first()
    assert (best.position, best.threshold) == (0, 0.5)


@pytest.mark.parametrize("bad", [[], None, [1.2], [0.3, -0.1]])
def test_invalid_threshold_lists_are_rejected(scored, bad):
    with pytest.raises(ValueError):
        metrics.threshold_sweep(scored, bad)


def test_recall_never_rises_with_threshold(scored):
    ts = [i / 20 for i in range(21)]
    rows = metrics.threshold_sweep(scored, ts).orderBy("position").collect()
    recalls = [r.recall_fail for r in rows]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_confusion_matrix_has_both_rows(scored, spark):
    rows = {r.truth: (r.pred_ok, r.pred_fail) for r in metrics.confusion_matrix(scored, 0.5).collect()}
    assert rows == {"true_ok(A)": (3, 2), "true_fail(BC+)": (1, 3)}
    empty = scored.where("false")
    rows = {r.truth: (r.pred_ok, r.pred_fail) for r in metrics.confusion_matrix(empty, 0.5).collect()}
    assert rows == {"true_ok(A)": (0, 0), "true_fail(BC+)": (0, 0)}


def test_class_report(scored):
    rows = {r.label: r for r in metrics.class_report(scored, 0.5).collect()}
    assert rows["0"].precision == pytest.approx(0.75) and rows["0"].recall == pytest.approx(0.6)
    assert rows["1"].precision == pytest.approx(0.6) and rows["1"].recall == pytest.approx(0.75)
    assert rows["macro avg"].precision == pytest.approx(0.675)
    assert rows["weighted avg"].precision == pytest.approx((0.75 * 5 + 0.6 * 4) / 9)
    assert rows["weighted avg"].recall == pytest.approx(6 / 9)
    assert rows["0"].support == 5 and rows["macro avg"].support == 9
    assert all(r.accuracy == pytest.approx(6 / 9) for r in rows.values())


def test_null_and_nan_scores_are_not_fails(spark):
    df = spark.createDataFrame(
        [("a", None, 1, None), ("b", None, 1, float("nan")), ("c", None, 0, 0.9)],
        "camis string, inspection_date_t date, y_t1 int, p_fail double",
    )
    r = metrics.threshold_metrics(df, 0.5).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (0, 1, 2, 0)


def test_ranking_quality_against_pairs(scored, spark):
    long = scored.selectExpr("'m' AS predictor", "y_t1", "p_fail")
    r = metrics.ranking_quality(long).first()
    pos = [p for y, p in SCORES if y == 1]
    neg = [p for y, p in SCORES if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert r.roc_auc == pytest.approx(pairs / (len(pos) * len(neg)))
    # Average precision by its definition, one step per distinct score.
    ap, prev_recall = 0.0, 0.0
    for s in sorted({p for _, p in SCORES}, reverse=True):
        tp = sum(1 for y, p in SCORES if p >= s and y == 1)
        fp = sum(1 for y, p in SCORES if p >= s and y == 0)
        recall = tp / len(pos)
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    assert r.average_precision == pytest.approx(ap)


def test_calibration_bins(scored):
    rows = {r.bin: r for r in metrics.calibration_table(scored).collect()}
    # 0.1 opens bin 1; 0.9 falls in the closed last bin.
    assert rows[9].n == 1 and rows[5].n == 2 and rows[0].n == 1 and rows[1].n == 1
    assert rows[5].fail_rate == pytest.approx(0.5)


def test_persistence_falls_back_one_event(spark):
    df = spark.createDataFrame(
        [("p", None, "C"), ("q", "C", None), ("r", "A", "C"), ("s", None, "A"), ("t", "B", "B"), ("u", None, None), ("v", "A", None)],
        "camis string, grade_t string, prev_grade string",
    )
    got = [r.p for r in df.select(baselines.persistence_p_fail().alias("p")).collect()]
    assert got == [1.0, 1.0, 0.0, 0.0, 1.0, 0.0, 0.0]


def test_conditional_rate_falls_back_to_overall(spark):
    train = spark.createDataFrame(
        [("A", 0), ("A", 0), ("A", 1), ("B", 1), (None, 1)], "grade_t string, y_t1 int"
    )
    test = spark.createDataFrame(
        [("t1", "A", 0), ("t2", "B", 1), ("t3", "C", 0), ("t4", None, 1)],
        "camis string, grade_t string, y_t1 int",
    ).withColumn("inspection_date_t", F.lit(None).cast("date"))
    rates = baselines.conditional_rates(train)
    got = {r.camis: r.p_fail for r in baselines.conditional_rate_scores(test, rates).collect()}
    assert got["t1"] == pytest.approx(1 / 3)
    assert got["t2"] == pytest.approx(1.0)
    assert got["t3"] == pytest.approx(0.6)
    assert got["t4"] == pytest.approx(0.6)
    empty = baselines.conditional_rates(train.where("false"))
    overall = [r for r in empty.collect() if r.kind == "overall"][0]
    assert overall.fail_rate == 0.0 and overall.n_train == 0


def test_ranking_quality_of_an_empty_test_side_has_a_row_per_predictor(spark):
    none = spark.createDataFrame([], "y_t1 int, a double, b double")
    got = metrics.ranking_quality(metrics.score_counts(none, ["a", "b"]), predictors=["a", "b"]).collect()
    assert sorted(tuple(r) for r in got) == [("a", 0, 0, None, None), ("b", 0, 0, None, None)]
