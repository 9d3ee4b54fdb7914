"""Named queries over a folder of source tables.

Each function takes a session and the folder holding the Parquet tables
(``inspection_rows``, ``fetch_pages``, ``source_columns``, ``threshold_lists``)
and returns a lazy DataFrame. They compose the operators with the parameters
the inspection study uses: a 20% test fraction, the working threshold 0.5,
look-back from 2026-01-01 over three years, and so on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators import audit, baselines, features, forest, history, metrics, models, projection, quantiles, rollup, split
from eventcast.sources.live import paged_rows, source_reads

TEST_FRACTION = 0.2
WORKING_THRESHOLD = 0.5
COMPARISON_THRESHOLDS = [0.5, 0.7]
SWEEP_THRESHOLDS = [0.5, 0.7, 0.15, 0.2, 0.5]
LOOKBACK_AS_OF = "2026-01-01"
LOOKBACK_YEARS = 3
SPLIT_DATE = "2025-01-01"
FOREST_TREES = 400
SEED = 42
KEY = ["camis", "inspection_date_t"]
BASELINE_KEYS = ["always_a", "persistence", "conditional_rate"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "inspection_rows")


def events_of(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.event_rollup(raw_rows(spark, folder))


def examples_of(spark: SparkSession, folder: str, with_last_known_grade: bool = False) -> DataFrame:
    return history.supervised_examples(events_of(spark, folder), with_last_known_grade=with_last_known_grade)


def quantile_split_of(spark: SparkSession, folder: str, with_last_known_grade: bool = False) -> DataFrame:
    """Examples with their side of the quantile split.

    The examples feed both the cutoff and the sides, and often several
    aggregates after that, so they are persisted (memory, spilling to disk)
    rather than rebuilt from raw rows each time.
    """
    examples = examples_of(spark, folder, with_last_known_grade).persist(StorageLevel.MEMORY_AND_DISK)
    return split.split_at_quantile(examples, TEST_FRACTION)


def sides_of(spark: SparkSession, folder: str, with_last_known_grade: bool = False) -> tuple[DataFrame, DataFrame]:
    """Training and test sides of the quantile split, persisted for reuse."""
    s = quantile_split_of(spark, folder, with_last_known_grade).persist(StorageLevel.MEMORY_AND_DISK)
    return s.where(F.col("side") == "train"), s.where(F.col("side") == "test")


# Ingest -----------------------------------------------------------------


def paged_fetch_query(spark: SparkSession, folder: str) -> DataFrame:
    """All records of each live source that could be read to its end."""
    return paged_rows(table(spark, folder, "source_responses"), table(spark, folder, "source_columns"))


def paged_fetch_failures_query(spark: SparkSession, folder: str) -> DataFrame:
    """Live sources that gave no rows, and why."""
    reads = source_reads(table(spark, folder, "source_responses"), table(spark, folder, "source_columns"))
    return reads.where("failure IS NOT NULL").select("source_name", "dataset_id", "failure")


def source_projection_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows on the wanted source columns only: names, districts and load times never travel further."""
    return projection.source_projection(raw_rows(spark, folder))


def lookback_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows visited on or after the three-year look-back bound from 2026-01-01."""
    return projection.lookback_filter(raw_rows(spark, folder), LOOKBACK_AS_OF, LOOKBACK_YEARS)


def leakage_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Examples whose features rest on rows that the source loaded only after the next inspection."""
    return audit.leakage_audit(raw_rows(spark, folder))


# Events and history -----------------------------------------------------


def clean_observations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row typed: visit day, letter grade, numeric score, violation and critical flags."""
    return rollup.clean_observations(raw_rows(spark, folder))


def event_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    """One event per business and visit day, with first non-null type, grade and score and violation counts."""
    return events_of(spark, folder)


def event_rollup_sparse_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up of a source offering only key, date and visit type."""
    sparse = raw_rows(spark, folder).select("row_seq", "camis", "inspection_date", "inspection_type")
    return rollup.event_rollup(sparse)


def entity_timeline_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each business's events numbered in time order, with its event count: history lengths and skew."""
    return history.entity_timeline(events_of(spark, folder))


def previous_event_query(spark: SparkSession, folder: str) -> DataFrame:
    """Grade, score and counts of each business's event just before."""
    return history.previous_event(events_of(spark, folder))


def trailing_means_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and counts over up to three preceding events of the same business."""
    return history.trailing_means(events_of(spark, folder))


def next_event_query(spark: SparkSession, folder: str) -> DataFrame:
    """Visit day and grade of each business's event just after."""
    return history.next_event(events_of(spark, folder))


def supervised_examples_query(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled examples: event, history features, next event's day and grade, and the 0/1 fail label."""
    return examples_of(spark, folder)


# Splits -----------------------------------------------------------------


def split_at_date_query(spark: SparkSession, folder: str) -> DataFrame:
    """Examples split at the label date 2025-01-01."""
    s = split.split_at_date(examples_of(spark, folder), SPLIT_DATE)
    return s.select(*KEY, "side", "method")


def split_at_quantile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Examples split at the interpolated 80% quantile of label dates; the newest fifth is the test side."""
    return quantile_split_of(spark, folder).select(*KEY, "side", "method")


def split_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """The quantile split in one row: cutoff, side sizes, positives and unlabelled examples."""
    return split.split_summary(examples_of(spark, folder), TEST_FRACTION)


def approx_split_cutoff_query(spark: SparkSession, folder: str) -> DataFrame:
    """The test cutoff from an approximate 80% quantile, for label dates too many for an exact one."""
    return split.approx_cutoff(examples_of(spark, folder), TEST_FRACTION)


def split_entity_overlap_query(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with examples on the training side, the test side and both."""
    return split.split_entity_overlap(quantile_split_of(spark, folder))


def class_balance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Examples, fail labels and fail rate on each side of the split."""
    return split.class_balance(quantile_split_of(spark, folder))


def grade_transitions_query(spark: SparkSession, folder: str) -> DataFrame:
    """How each current grade moves to the next one: counts and shares."""
    return split.grade_transitions(examples_of(spark, folder))


# Baselines and metrics --------------------------------------------------


def _test_side(spark: SparkSession, folder: str, with_last_known_grade: bool = False) -> DataFrame:
    return quantile_split_of(spark, folder, with_last_known_grade).where(F.col("side") == "test")


def always_a_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Test examples scored by the always-A guess (fail probability 0)."""
    return baselines.always_a_scores(_test_side(spark, folder))


def persistence_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Test examples scored by persistence: the current grade, or the previous one, fails."""
    return baselines.persistence_scores(_test_side(spark, folder))


def last_observed_grade_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Test examples scored by the latest known grade up to the event, however far back."""
    return baselines.last_observed_grade_scores(_test_side(spark, folder, with_last_known_grade=True))


def conditional_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Training fail rate per current grade, and overall."""
    s = quantile_split_of(spark, folder)
    return baselines.conditional_rates(s.where(F.col("side") == "train"))


def conditional_rate_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Test examples scored by their grade's training fail rate."""
    s = quantile_split_of(spark, folder)
    rates = baselines.conditional_rates(s.where(F.col("side") == "train"))
    return baselines.conditional_rate_scores(s.where(F.col("side") == "test"), rates)


def baseline_score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Test examples with one score column per baseline, from one split."""
    s = quantile_split_of(spark, folder)
    train, test = s.where(F.col("side") == "train"), s.where(F.col("side") == "test")
    rates = baselines.conditional_rates(train)
    scored = baselines.add_conditional_rate(test, rates, "conditional_rate")
    return scored.select(
        *KEY,
        "y_t1",
        F.lit(0.0).alias("always_a"),
        baselines.persistence_p_fail().alias("persistence"),
        "conditional_rate",
    )


def baseline_metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    """How well the always-A guess and the current grade predict the next grade on the test side."""
    s = _test_side(spark, folder)
    wide = s.select(*KEY, "y_t1", F.lit(0.0).alias("always_a"), baselines.persistence_p_fail().alias("persistence"))
    counts = metrics.confusion_counts(wide, {"always_a": "always_a", "persistence": "persistence"}, [WORKING_THRESHOLD])
    return metrics.with_fail_metrics(counts).select(
        "predictor", "threshold", F.col("n").alias("n_test"), *metrics.COUNT_COLUMNS, *metrics.METRIC_COLUMNS
    )


def threshold_metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fail-class precision, recall and F1 of the conditional-rate scores at 0.5."""
    return metrics.threshold_metrics(conditional_rate_scores_query(spark, folder), WORKING_THRESHOLD)


def threshold_sweep_query(spark: SparkSession, folder: str) -> DataFrame:
    """The same metrics over a threshold list, in the caller's order with repeats."""
    return metrics.threshold_sweep(conditional_rate_scores_query(spark, folder), SWEEP_THRESHOLDS)


def best_threshold_query(spark: SparkSession, folder: str) -> DataFrame:
    """The swept threshold with the highest F1, first listed on ties; reported, never applied."""
    return metrics.best_threshold(threshold_sweep_query(spark, folder))


def class_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return metrics.class_report(conditional_rate_scores_query(spark, folder), WORKING_THRESHOLD)


def calibration_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted fail probability against observed fail rate in ten score bins."""
    return metrics.calibration_table(conditional_rate_scores_query(spark, folder))


def roc_pr_auc_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking quality of each baseline's scores: ROC AUC and average precision."""
    scores = metrics.score_counts(baseline_score_table(spark, folder), BASELINE_KEYS)
    return metrics.ranking_quality(scores, predictors=BASELINE_KEYS)


def baseline_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of every baseline at thresholds 0.5 and 0.7."""
    wide = baseline_score_table(spark, folder)
    counts = metrics.confusion_counts(wide, {k: k for k in BASELINE_KEYS}, COMPARISON_THRESHOLDS)
    return metrics.with_fail_metrics(counts).select("predictor", "threshold", *metrics.METRIC_COLUMNS)


def baseline_sweep_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested threshold list, validated and swept for its baseline."""
    scores = metrics.score_counts(baseline_score_table(spark, folder), BASELINE_KEYS)
    return metrics.sweep_requests(scores, table(spark, folder, "threshold_lists"), BASELINE_KEYS)


# Features and models ----------------------------------------------------


def feature_projection_query(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve allowed model features and the label; keys and future values excluded."""
    return features.feature_projection(examples_of(spark, folder))


def median_fill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact training median of each numeric feature, the fill value for missing numbers."""
    return features.median_fill(quantile_split_of(spark, folder).where(F.col("side") == "train"))


def approx_median_fill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate training medians, for measures with too many distinct values."""
    return features.median_fill(quantile_split_of(spark, folder).where(F.col("side") == "train"), approx=True)


def selected_median_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact training medians by selection, for measures with too many distinct values to count each."""
    train, _ = sides_of(spark, folder)
    found = quantiles.exact_quantiles(train, features.NUMERIC_FEATURES)
    rows = [(name, n, median, n > 0) for name, (n, median) in found.items()]
    return spark.createDataFrame(rows, "feature string, n_values long, median double, kept boolean")


def population_scale_query(spark: SparkSession, folder: str) -> DataFrame:
    """Population standard deviation of each median-filled feature, the divisor of the scaled value."""
    train, _ = sides_of(spark, folder)
    medians = {r["feature"]: r["median"] for r in features.median_fill(train).collect()}
    return features.population_scale(train, medians)


def mode_fill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent training value of each categorical feature."""
    return features.mode_fill(quantile_split_of(spark, folder).where(F.col("side") == "train"))


def one_hot_encoding_query(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slots of each categorical feature: sorted distinct training values after mode fill."""
    train, _ = sides_of(spark, folder)
    modes = {r["feature"]: r["mode"] for r in features.mode_fill(train).collect()}
    return features.one_hot_slots(features.category_counts(train), modes)


def one_hot_null_category_query(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slots keeping a missing category as its own last slot."""
    train = quantile_split_of(spark, folder).where(F.col("side") == "train")
    return features.one_hot_slots(features.category_counts(train), null_category=True)


def class_weights_query(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training side."""
    return features.class_weights(quantile_split_of(spark, folder).where(F.col("side") == "train"))


def feature_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every example as the model's numeric vector, with all statistics fitted on the training side."""
    s = quantile_split_of(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = features.fit_preprocessing(s.where(F.col("side") == "train"))
    return fitted.encode(s).select(*KEY, "side", "features", "y_t1")


def _logistic(spark: SparkSession, folder: str):
    train, test = sides_of(spark, folder)
    return models.fit_logistic(train), test


def logistic_fit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression, one per feature slot plus the intercept."""
    trained, _ = _logistic(spark, folder)
    return models.logistic_coefficients(trained)


def logistic_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fail probability of each test example under the logistic model."""
    trained, test = _logistic(spark, folder)
    return models.score(trained.model, test)


def logistic_threshold_sweep_query(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic model's metrics at 0.5 and 0.7, best flagged."""
    sweep = metrics.threshold_sweep(logistic_scores_query(spark, folder), COMPARISON_THRESHOLDS)
    return metrics.mark_best(sweep)


def _forest(spark: SparkSession, folder: str):
    train, test = sides_of(spark, folder)
    return models.fit_forest(train, FOREST_TREES, seed=SEED), test


def forest_fit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-slot importance of the fitted forest, with its size."""
    trained, _ = _forest(spark, folder)
    nodes = trained.model.nodes
    slots = spark.createDataFrame(list(enumerate(trained.preprocessing.slot_names())), "slot int, name string")
    size = nodes.agg(F.countDistinct("tree").cast("int").alias("num_trees"), F.count("*").alias("total_nodes"))
    importance = F.coalesce("importance", F.lit(0.0)).alias("importance")
    return slots.join(forest.importances(nodes), "slot", "left").crossJoin(F.broadcast(size)).select(
        F.col("name").alias("slot"), importance, "num_trees", "total_nodes"
    )


def forest_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fail probability of each test example under the 400-tree random forest."""
    trained, test = _forest(spark, folder)
    return models.score(trained.model, test)


def forest_threshold_sweep_query(spark: SparkSession, folder: str) -> DataFrame:
    """The forest part of the model comparison: metrics at 0.5 and 0.7."""
    trained, test = _forest(spark, folder)
    sweep = metrics.threshold_sweep(models.score(trained.model, test), COMPARISON_THRESHOLDS)
    return metrics.mark_best(sweep)
