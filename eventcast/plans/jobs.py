"""Batch jobs that exchange stored tables and models, as a scheduled pipeline does.

    fetch pages ─▶ snapshots + manifests ─▶ examples ─▶ models ─▶ evaluation, comparison

Each stage reads what the previous one wrote, overwrites its own output, and
can be rerun after a failure with the same result. The ``*_query`` functions
run a stage over a folder of source tables inside a fresh folder under the
session's shared folder and return its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators import baselines, bootstrap, history, metrics, models, rollup, split
from eventcast.operators.features import check_feature_list
from eventcast.operators.projection import raw_type_validation
from eventcast.plans import queries as q
from eventcast.session import run_dir
from eventcast.sources import pages as page_source
from eventcast.sources.live import paged_rows, source_reads
from eventcast.sources.snapshot import (
    content_fingerprint,
    empty_snapshots,
    read_snapshots,
    snapshot_manifest,
    table_fingerprint,
    write_manifests,
    write_snapshots,
    write_table,
)
from eventcast.spec import FEATURE_COLUMNS

KEY = ["camis", "inspection_date_t"]
#: Sources whose names start so are the numbered parts of the raw inspection log.
LOG_PREFIX = "log-"
#: What the run metadata calls each model.
MODEL_NAMES = {"logreg": "LogisticRegression", "rf": "RandomForestClassifier"}
BACKTEST_STARTS = ["2023-01-01", "2024-01-01", "2025-01-01"]


# Stages -----------------------------------------------------------------


def fetch_snapshots_job(spark: SparkSession, pages: DataFrame, source_columns: DataFrame, out: str) -> DataFrame:
    """Write every snapshot's latest complete run and its manifest.

    Returns the run table; snapshots whose runs are all incomplete are listed
    by :func:`eventcast.sources.pages.snapshots_to_refetch`, so a
    scheduler can start new runs for them.
    """
    runs = page_source.fetch_runs(pages, source_columns).persist()
    rows = page_source.snapshot_rows(pages, runs.where("winner"))
    columns = page_source.SNAPSHOT_COLUMNS
    write_snapshots(rows.unionByName(empty_snapshots(runs, columns)), f"{out}/snapshots")
    written = read_snapshots(spark, f"{out}/snapshots", columns)
    write_manifests(snapshot_manifest(written, runs, source_columns), f"{out}/manifests")
    return runs


def fetch_log_job(spark: SparkSession, responses: DataFrame, source_columns: DataFrame, out: str) -> DataFrame:
    """Read the numbered parts of the raw log and write them as one table, in order.

    A part that can't be read completely stops the job with its reason.
    """
    parts = responses.where(F.col("source_name").startswith(LOG_PREFIX))
    failed = source_reads(parts, source_columns).where("failure IS NOT NULL").first()
    if failed:
        raise RuntimeError(f"source {failed['source_name']!r} was not read: {failed['failure']}")
    number = F.regexp_extract("source_name", r"([0-9]+)$", 1).cast("bigint")
    rows = paged_rows(parts, source_columns).withColumn("row_seq", F.shiftleft(number, 40) + F.col("row_seq"))
    write_table(rows.drop("source_name"), out)
    return spark.read.parquet(out)


def quarantine_job(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write every value that is missing or unreadable to a quarantine table."""
    write_table(raw_type_validation(raw), out)
    return spark.read.parquet(out)


def build_examples_job(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Raw snapshot → events → history and labels → example table (overwrite)."""
    raw = spark.read.parquet(raw_path)
    examples = history.supervised_examples(rollup.event_rollup(raw))
    write_table(examples, out_path)
    return spark.read.parquet(out_path)


def _train_side(spark: SparkSession, examples_path: str, test_fraction: float | None, test_start: str | None = None):
    """The cutoff day and the examples labelled before it: an explicit date, or else the fraction's quantile."""
    examples = spark.read.parquet(examples_path)
    if test_start is not None:
        cutoff = float((dt.date.fromisoformat(test_start) - dt.date(1970, 1, 1)).days)
    else:
        cutoff = split.quantile_cutoff(examples, test_fraction).first()["cutoff_day"]
    sided = split.with_side(examples, spark.createDataFrame([(cutoff,)], "cutoff_day double"))
    return cutoff, sided.where(F.col("side") == "train").persist(), sided


def train_logistic_job(
    spark: SparkSession, examples_path: str, model_path: str, test_fraction: float = 0.2, test_start: str | None = None
) -> DataFrame:
    """Fit preprocessing and the balanced logistic model on the training side
    and store them, with the cutoff, as one model. Returns the coefficients.

    ``test_start`` (YYYY-MM-DD) replaces the test fraction."""
    cutoff, train, _ = _train_side(spark, examples_path, test_fraction, test_start)
    trained = models.fit_logistic(train, cutoff_day=cutoff)
    trained.test_fraction = None if test_start else test_fraction
    trained.save(model_path)
    train.unpersist()
    return models.logistic_coefficients(trained)


def train_forest_job(
    spark: SparkSession,
    examples_path: str,
    model_path: str,
    test_fraction: float = 0.2,
    num_trees: int = 400,
    max_depth: int | None = None,
    seed: int = 42,
    test_start: str | None = None,
) -> DataFrame:
    """Fit and store the balanced random forest. Returns one row describing it."""
    cutoff, train, _ = _train_side(spark, examples_path, test_fraction, test_start)
    trained = models.fit_forest(train, num_trees, max_depth, seed, cutoff_day=cutoff)
    trained.test_fraction = None if test_start else test_fraction
    trained.save(model_path)
    train.unpersist()
    return models.TrainedModel.load(spark, model_path).model.nodes.agg(
        F.lit(trained.model_key).alias("model_key"),
        F.countDistinct("tree").cast("int").alias("num_trees"),
        F.max("depth").alias("max_depth"),
        F.count("*").alias("total_nodes"),
        F.lit(cutoff).cast("double").alias("cutoff_day"),
    )


def _test_side(spark: SparkSession, examples_path: str, cutoff_day: float) -> DataFrame:
    examples = spark.read.parquet(examples_path)
    sided = split.with_side(examples, spark.createDataFrame([(cutoff_day,)], "cutoff_day double"))
    return sided.where(F.col("side") == "test")


def score_test_side(spark: SparkSession, examples_path: str, model_path: str, out: str) -> models.TrainedModel:
    """Write the test side's scores under a stored model and the two simple baselines, one column each.

    Whatever is measured or compared later reads this table, so the model runs once.
    """
    trained = models.TrainedModel.load(spark, model_path)
    test = _test_side(spark, examples_path, trained.cutoff_day)
    scored = models.add_score(trained.model, test, trained.model_key)
    persistence = baselines.persistence_p_fail().alias("persistence")
    write_table(scored.select(*KEY, "y_t1", trained.model_key, F.lit(0.0).alias("always_a"), persistence), out)
    return trained


def evaluate_model_job(
    spark: SparkSession,
    examples_path: str,
    model_path: str,
    out_dir: str,
    threshold: float = 0.5,
    tuning_thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Score the test side with a stored model and the two simple baselines.

    Writes ``scores`` (a row per test example), ``metrics`` (JSON: test size, run metadata, one record per
    predictor, the model's class report and optional threshold tuning) and
    ``confusion_matrix`` (CSV, truth rows × decision columns). Returns one
    row per predictor with counts and fail-class metrics.
    """
    trained = score_test_side(spark, examples_path, model_path, f"{out_dir}/scores")
    wide = spark.read.parquet(f"{out_dir}/scores")
    predictors = {trained.model_key: trained.model_key, "always_a": "always_a", "persistence": "persistence"}
    result = metrics.with_fail_metrics(metrics.confusion_counts(wide, predictors, [threshold])).select(
        "predictor", "threshold", F.col("n").alias("n_test"), *metrics.COUNT_COLUMNS, *metrics.METRIC_COLUMNS
    )
    rows = [r.asDict() for r in result.collect()]
    model_scores = wide.select("y_t1", F.col(trained.model_key).alias("p_fail"))
    report = {
        "n_test": rows[0]["n_test"] if rows else 0,
        "run_metadata": {
            "model_key": trained.model_key,
            "model_name": MODEL_NAMES[trained.model_key],
            "split_method": "time-quantile" if trained.test_fraction is not None else "time-cutoff",
            "test_fraction": trained.test_fraction,
            "cutoff_day": trained.cutoff_day,
            "cutoff_date": str(
                spark.range(1).select(F.date_from_unix_date(F.floor(F.lit(trained.cutoff_day)).cast("int"))).first()[0]
            ),
            "dataset_fingerprint": table_fingerprint(spark, examples_path).first().asDict(),
            "feature_columns": check_feature_list(FEATURE_COLUMNS),
        },
        **{r["predictor"]: {k: r[k] for k in ("threshold", *metrics.METRIC_COLUMNS)} for r in rows},
        f"{trained.model_key}_report": [
            r.asDict() for r in metrics.class_report(model_scores, threshold).collect()
        ],
    }
    if tuning_thresholds:
        sweep = metrics.mark_best(metrics.threshold_sweep(model_scores, tuning_thresholds))
        sweep_rows = [r.asDict() for r in sweep.orderBy("position").collect()]
        report[f"{trained.model_key}_threshold_tuning"] = {
            "thresholds": list(tuning_thresholds),
            "rows": sweep_rows,
            "best": next((r for r in sweep_rows if r["is_best"]), None),
            "chosen_threshold": threshold,
        }
    text = json.dumps(report, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "report string").coalesce(1).write.mode("overwrite").text(f"{out_dir}/metrics")
    write_confusion_matrix(metrics.confusion_matrix(model_scores, threshold), f"{out_dir}/confusion_matrix")
    return spark.createDataFrame(rows, result.schema)


def write_confusion_matrix(matrix: DataFrame, out: str) -> None:
    """The confusion table as one CSV file with a header."""
    named = matrix.select("truth", F.col("pred_ok").alias("pred_ok(A)"), F.col("pred_fail").alias("pred_fail(BC+)"))
    named.coalesce(1).write.mode("overwrite").option("header", True).csv(out)


def compare_scores(spark: SparkSession, score_paths: dict[str, str], thresholds: Sequence[float] = (0.5, 0.7)) -> DataFrame:
    """Precision, recall and F1 of models at each threshold, from the scores that each one left on the same test side."""
    counts = [metrics.confusion_counts(spark.read.parquet(path), {key: key}, list(thresholds)) for key, path in score_paths.items()]
    return metrics.with_fail_metrics(reduce(DataFrame.union, counts)).select(
        F.col("predictor").alias("model"), "threshold", *metrics.METRIC_COLUMNS
    )


def compare_models_job(
    spark: SparkSession, examples_path: str, model_paths: dict[str, str], out: str, thresholds: Sequence[float] = (0.5, 0.7)
) -> DataFrame:
    """Score the test side with each stored model, write the scores under ``out`` and compare them in one table."""
    for key, path in model_paths.items():
        score_test_side(spark, examples_path, path, f"{out}/{key}")
    return compare_scores(spark, {key: f"{out}/{key}" for key in model_paths}, thresholds)


def f1_gain_interval_job(spark: SparkSession, scores_path: str, model_key: str = "logreg", threshold: float = 0.5) -> DataFrame:
    """The F1 gain of a model over each simple baseline, with a 95 % interval, from the scores it left on the test side."""
    return bootstrap.f1_gains(spark.read.parquet(scores_path), model_key, ["always_a", "persistence"], threshold)


def score_upcoming_job(spark: SparkSession, raw: DataFrame, model_path: str, out: str) -> DataFrame:
    """Write each entity's probability that its coming event fails, from its latest dated event.

    The stored model is applied as it is, and no label is needed.
    """
    trained = models.TrainedModel.load(spark, model_path)
    timeline = history.add_history(rollup.event_rollup(raw))
    latest = timeline.where("inspection_date_t IS NOT NULL AND inspection_date_t1 IS NULL")
    write_table(models.add_score(trained.model, latest).select(*KEY, "p_fail"), out)
    return spark.read.parquet(out)


def backtest_job(spark: SparkSession, examples_path: str, out: str, test_starts: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Train anew before each test start and measure model and baselines on the labels from there on.

    Each test start leaves its model, its cutoff and its run metadata in a
    folder of its own. Returns one row per test start and predictor.
    """
    results = []
    for start in test_starts:
        train_logistic_job(spark, examples_path, f"{out}/{start}/logreg", test_start=start)
        evaluated = evaluate_model_job(spark, examples_path, f"{out}/{start}/logreg", f"{out}/{start}/eval", threshold)
        train = _train_side(spark, examples_path, None, start)[1]
        n_train = train.count()
        train.unpersist()
        results.append(evaluated.select(
            F.lit(start).cast("date").alias("test_start"), "predictor", F.lit(n_train).cast("bigint").alias("n_train"), "n_test",
            (F.col("tp") + F.col("fn")).alias("n_fail"), *metrics.METRIC_COLUMNS,
        ))
    return reduce(DataFrame.union, results)


def confusion_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Truth against decision at the working threshold, both rows always present; written as CSV and read back."""
    out = f"{run_dir(spark, 'confusion')}/confusion_matrix"
    write_confusion_matrix(metrics.confusion_matrix(q.conditional_rate_scores_query(spark, folder), q.WORKING_THRESHOLD), out)
    return spark.read.option("header", True).schema("truth string, pred_ok bigint, pred_fail bigint").csv(out)


def model_reload_scores(spark: SparkSession, examples_path: str, model_path: str) -> DataFrame:
    """Scores of a freshly fitted logistic model beside the scores of the same
    model stored and loaded again in a new session."""
    cutoff, train, _ = _train_side(spark, examples_path, 0.2)
    trained = models.fit_logistic(train, cutoff_day=cutoff)
    trained.save(model_path)
    fresh = spark.newSession()
    reloaded = models.TrainedModel.load(fresh, model_path)
    test = _test_side(spark, examples_path, cutoff)
    both = models.add_score(reloaded.model, models.add_score(trained.model, test, "p_fail"), "p_fail_reloaded")
    return both.select(*KEY, "p_fail", "p_fail_reloaded")


# Queries over a folder of source tables -----------------------------------


def _examples_table(spark: SparkSession, folder: str, work: str) -> str:
    path = f"{work}/examples"
    build_examples_job(spark, f"{folder.rstrip('/')}/inspection_rows.parquet", path)
    return path


def build_examples_job_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "build-examples")
    return build_examples_job(spark, f"{folder.rstrip('/')}/inspection_rows.parquet", f"{work}/examples")


def train_logistic_job_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "train-logistic")
    return train_logistic_job(spark, _examples_table(spark, folder, work), f"{work}/logreg")


def train_forest_job_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "train-forest")
    return train_forest_job(
        spark, _examples_table(spark, folder, work), f"{work}/rf", num_trees=q.FOREST_TREES
    )


def evaluate_model_job_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "evaluate")
    examples = _examples_table(spark, folder, work)
    train_logistic_job(spark, examples, f"{work}/logreg")
    return evaluate_model_job(spark, examples, f"{work}/logreg", f"{work}/eval", 0.5)


def f1_gain_interval_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Is the logistic model really better than each baseline? Its F1 gain, with an interval from resampled businesses."""
    work = run_dir(spark, "f1-gain")
    examples = _examples_table(spark, folder, work)
    train_logistic_job(spark, examples, f"{work}/logreg")
    score_test_side(spark, examples, f"{work}/logreg", f"{work}/scores")
    return f1_gain_interval_job(spark, f"{work}/scores")


def evaluate_forest_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation report of the stored forest beside the two simple baselines."""
    work = run_dir(spark, "evaluate-forest")
    examples = _examples_table(spark, folder, work)
    train_forest_job(spark, examples, f"{work}/rf", num_trees=q.FOREST_TREES)
    return evaluate_model_job(spark, examples, f"{work}/rf", f"{work}/eval", 0.5)


def compare_models_job_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "compare")
    examples = _examples_table(spark, folder, work)
    train_logistic_job(spark, examples, f"{work}/logreg")
    train_forest_job(spark, examples, f"{work}/rf", num_trees=q.FOREST_TREES)
    return compare_models_job(spark, examples, {"logreg": f"{work}/logreg", "rf": f"{work}/rf"}, f"{work}/scores")


def model_reload_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "reload")
    return model_reload_scores(spark, _examples_table(spark, folder, work), f"{work}/logreg")


def score_upcoming_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every business's probability of a B or C at its coming inspection."""
    work = run_dir(spark, "upcoming")
    train_logistic_job(spark, _examples_table(spark, folder, work), f"{work}/logreg")
    return score_upcoming_job(spark, q.raw_rows(spark, folder), f"{work}/logreg", f"{work}/scores")


def backtest_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """How well model and baselines would have predicted from the start of each of three years on."""
    work = run_dir(spark, "backtest")
    return backtest_job(spark, _examples_table(spark, folder, work), work, BACKTEST_STARTS)


def table_fingerprint_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "fingerprint")
    return table_fingerprint(spark, _examples_table(spark, folder, work))


def content_fingerprint_query(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and content fingerprint of the stored example table: equal for equal examples, however they are stored."""
    return content_fingerprint(spark.read.parquet(_examples_table(spark, folder, run_dir(spark, "content"))))


def snapshot_manifest_query(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest written beside each snapshot, read back from its JSON file."""
    work = run_dir(spark, "manifests")
    fetch_snapshots_job(spark, q.table(spark, folder, "fetch_pages"), q.table(spark, folder, "source_columns"), work)
    form = "snapshot_name string, dataset_id string, fetch_id string, since_date date, rows bigint, columns array<string>, written_at timestamp"
    return spark.read.schema(form).json(f"{work}/manifests").select(*(f.split()[0] for f in form.split(", ")))


def fetch_snapshot_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw inspection rows of each snapshot's latest complete fetch run, as written."""
    work = run_dir(spark, "snapshots")
    fetch_snapshots_job(spark, q.table(spark, folder, "fetch_pages"), q.table(spark, folder, "source_columns"), work)
    return read_snapshots(spark, f"{work}/snapshots", page_source.SNAPSHOT_COLUMNS)


def raw_type_validation_query(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: raw values missing where required or unreadable as their type."""
    return quarantine_job(spark, q.raw_rows(spark, folder), f"{run_dir(spark, 'quarantine')}/values")


def end_to_end_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch snapshots, build examples, train both models, evaluate and compare.

    Returns the comparison table. The raw log is read from its paged source, and
    each later stage reads only what the one before wrote.
    """
    return end_to_end_run(spark, folder, run_dir(spark, "end-to-end"), q.FOREST_TREES)


def end_to_end_run(spark: SparkSession, folder: str, work: str, num_trees: int) -> DataFrame:
    """The full run with its files under ``work``."""
    columns = q.table(spark, folder, "source_columns")
    fetch_snapshots_job(spark, q.table(spark, folder, "fetch_pages"), columns, f"{work}/fetch")
    fetch_log_job(spark, q.table(spark, folder, "source_responses"), columns, f"{work}/fetch/log")
    examples = f"{work}/examples"
    build_examples_job(spark, f"{work}/fetch/log", examples)
    train_logistic_job(spark, examples, f"{work}/logreg")
    train_forest_job(spark, examples, f"{work}/rf", num_trees=num_trees)
    evaluate_model_job(spark, examples, f"{work}/logreg", f"{work}/eval-logreg", 0.5, [0.5, 0.7])
    evaluate_model_job(spark, examples, f"{work}/rf", f"{work}/eval-rf", 0.5, [0.5, 0.7])
    return compare_scores(spark, {"logreg": f"{work}/eval-logreg/scores", "rf": f"{work}/eval-rf/scores"})
