"""Stored-table jobs and approximate statistics, checked by round trips and bounds."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast.operators import audit, features, history, rollup, split
from eventcast.plans import jobs
from eventcast.plans import queries as q
from eventcast.session import run_dir, shared_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_examples_round_trip_and_rerun(spark, odd_dir):
    work = run_dir(spark, "examples-job-test")
    raw = f"{odd_dir}/inspection_rows.parquet"
    first = jobs.build_examples_job(spark, raw, f"{work}/examples")
    expected = history.supervised_examples(rollup.event_rollup(spark.read.parquet(raw)))
    assert _rows(first) == _rows(expected)
    again = jobs.build_examples_job(spark, raw, f"{work}/examples")
    assert again.count() == expected.count()


def test_evaluation_writes_report_and_matrix(spark, small_dir):
    work = run_dir(spark, "evaluate-test")
    examples = f"{work}/examples"
    jobs.build_examples_job(spark, f"{small_dir}/inspection_rows.parquet", examples)
    jobs.train_logistic_job(spark, examples, f"{work}/logreg")
    result = {r.predictor: r for r in jobs.evaluate_model_job(
        spark, examples, f"{work}/logreg", f"{work}/eval", 0.5, [0.5, 0.7]
    ).collect()}
    assert set(result) == {"logreg", "always_a", "persistence"}
    # The baseline rows equal the stand-alone baseline query on the same split.
    base = {r.predictor: r for r in q.baseline_metrics_query(spark, small_dir).collect()}
    for key in ("always_a", "persistence"):
        assert (result[key].tp, result[key].fp, result[key].fn, result[key].tn) == (
            base[key].tp, base[key].fp, base[key].fn, base[key].tn
        )
    report = json.loads(spark.read.text(f"{work}/eval/metrics").first()[0])
    meta = report["run_metadata"]
    assert meta["split_method"] == "time-quantile" and meta["test_fraction"] == 0.2
    assert meta["dataset_fingerprint"]["exists"] is True
    assert "camis" not in meta["feature_columns"]
    assert report["logreg_threshold_tuning"]["chosen_threshold"] == 0.5
    matrix = spark.read.option("header", True).csv(f"{work}/eval/confusion_matrix")
    assert matrix.columns == ["truth", "pred_ok(A)", "pred_fail(BC+)"]
    cells = {r.truth: (int(r["pred_ok(A)"]), int(r["pred_fail(BC+)"])) for r in matrix.collect()}
    lr = result["logreg"]
    assert cells == {"true_ok(A)": (lr.tn, lr.fp), "true_fail(BC+)": (lr.fn, lr.tp)}


def test_approximate_cutoff_meets_its_rank_bound(spark, odd_dir):
    examples = q.examples_of(spark, odd_dir)
    row = split.approx_cutoff(examples, 0.2).first()
    days = np.array(
        [r[0] for r in examples.select(F.unix_date("inspection_date_t1")).collect() if r[0] is not None]
    )
    n = len(days)
    assert row.n_labelled == n and row.n_train + row.n_test == n
    assert row.cutoff_day in set(days.astype(float))
    assert (days < row.cutoff_day).sum() <= 0.81 * n
    assert (days <= row.cutoff_day).sum() >= 0.79 * n


def test_approximate_medians_meet_their_rank_bound(spark, odd_dir):
    train = q.quantile_split_of(spark, odd_dir).where("side = 'train'")
    approx = {r.feature: r for r in features.median_fill(train, approx=True).collect()}
    for feature, r in approx.items():
        values = np.array([v[0] for v in train.select(feature).collect() if v[0] is not None], dtype=float)
        assert r.n_values == len(values)
        if len(values) == 0:
            assert r.median is None and r.kept is False
            continue
        assert (values < r.median).sum() <= 0.51 * len(values)
        assert (values <= r.median).sum() >= 0.49 * len(values)


@pytest.mark.parametrize("folder", ["small_dir"])
def test_comparison_covers_both_models_and_thresholds(spark, request, folder):
    path = request.getfixturevalue(folder)
    work = run_dir(spark, "compare-test")
    examples = f"{work}/examples"
    jobs.build_examples_job(spark, os.path.join(path, "inspection_rows.parquet"), examples)
    jobs.train_logistic_job(spark, examples, f"{work}/logreg")
    # A small forest keeps the test quick; the comparison logic is the same.
    jobs.train_forest_job(spark, examples, f"{work}/rf", num_trees=10, max_depth=6)
    table = jobs.compare_models_job(spark, examples, {"logreg": f"{work}/logreg", "rf": f"{work}/rf"}, f"{work}/scores")
    rows = {(r.model, r.threshold): r for r in table.collect()}
    assert set(rows) == {("logreg", 0.5), ("logreg", 0.7), ("rf", 0.5), ("rf", 0.7)}
    assert rows[("logreg", 0.5)].recall_fail >= rows[("logreg", 0.7)].recall_fail


def test_full_run_goes_through_its_own_files(spark, small_dir, monkeypatch):
    work = run_dir(spark, "full-run-test")
    monkeypatch.setattr(q, "raw_rows", None)
    scored, add_score = [], jobs.models.add_score
    monkeypatch.setattr(jobs.models, "add_score", lambda model, examples, name: scored.append(name) or add_score(model, examples, name))
    got = jobs.end_to_end_run(spark, small_dir, work, num_trees=4).collect()
    assert {(r.model, r.threshold) for r in got} == {(m, t) for m in ("logreg", "rf") for t in (0.5, 0.7)}
    assert scored == ["logreg", "rf"]  # each model scores the test side once
    raw = spark.read.parquet(f"{small_dir}/inspection_rows.parquet")
    expected = history.supervised_examples(rollup.event_rollup(raw))
    assert _rows(spark.read.parquet(f"{work}/examples")) == _rows(expected)


def test_a_session_without_shared_folder_is_refused():
    class Session:
        conf = {}
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_upcoming_scores_cover_every_dated_business(spark, odd_dir, small_dir):
    work = run_dir(spark, "upcoming-test")
    jobs.build_examples_job(spark, f"{small_dir}/inspection_rows.parquet", f"{work}/examples")
    jobs.train_logistic_job(spark, f"{work}/examples", f"{work}/logreg")
    raw = spark.read.parquet(f"{odd_dir}/inspection_rows.parquet")
    got = {r.camis: r for r in jobs.score_upcoming_job(spark, raw, f"{work}/logreg", f"{work}/scores").collect()}
    events = rollup.event_rollup(raw).where("camis IS NOT NULL AND inspection_date_t IS NOT NULL")
    latest = {r[0]: r[1] for r in events.groupBy("camis").agg(F.max("inspection_date_t")).collect()}
    assert {k: r.inspection_date_t for k, r in got.items()} == latest
    assert all(0 < r.p_fail < 1 for r in got.values())
    one = next(iter(latest))
    alone = jobs.score_upcoming_job(spark, raw.where(F.col("camis") == one), f"{work}/logreg", f"{work}/one").first()
    assert alone.p_fail == got[one].p_fail


def test_backtest_measures_each_start_on_its_own(spark, small_dir):
    work = run_dir(spark, "backtest-test")
    jobs.build_examples_job(spark, f"{small_dir}/inspection_rows.parquet", f"{work}/examples")
    rows = {(str(r.test_start), r.predictor): r for r in jobs.backtest_job(spark, f"{work}/examples", work, ["2024-01-01", "2025-01-01"]).collect()}
    examples = spark.read.parquet(f"{work}/examples").where("inspection_date_t1 IS NOT NULL")
    for start in ("2024-01-01", "2025-01-01"):
        test = examples.where(F.col("inspection_date_t1") >= F.lit(start).cast("date"))
        r = rows[start, "persistence"]
        assert (r.n_train, r.n_test, r.n_fail) == (examples.count() - test.count(), test.count(), test.where("y_t1 = 1").count())
        assert rows[start, "always_a"].recall_fail == 0 and rows[start, "logreg"].recall_fail > 0
        meta = json.loads(spark.read.text(f"{work}/{start}/eval/metrics").first()[0])["run_metadata"]
        assert (meta["split_method"], meta["test_fraction"], meta["cutoff_date"]) == ("time-cutoff", None, start)


def test_late_rows_are_found_among_the_covered_events(spark):
    visits = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01"]
    late = {"2024-01-01": "2024-05-01 00:00:00", "2024-05-01": "2024-06-01 10:00:00"}
    rows = [(i, "k", day, "Routine", "B", "3", "V1", "text", "Critical", late.get(day, f"{day} 09:00:00")) for i, day in enumerate(visits + visits[:1])]
    names = "row_seq bigint, camis string, inspection_date string, inspection_type string, grade string, score string, violation_code string, violation_description string, critical_flag string, record_date string"
    raw = spark.createDataFrame(rows, names).withColumn("record_date", F.col("record_date").cast("timestamp"))
    got = [(r.n_source_rows, r.n_late_rows, r.leaks) for r in audit.leakage_audit(raw).orderBy("inspection_date_t").collect()]
    assert got == [(2, 2, True), (3, 2, True), (4, 2, True), (5, 2, True), (4, 1, True)]
    clean = audit.leakage_audit(raw.withColumn("record_date", F.lit(None).cast("timestamp"))).collect()
    assert {(r.n_late_rows, r.last_loaded_at, r.leaks) for r in clean} == {(0, None, False)}
