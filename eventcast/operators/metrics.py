"""Fail-class evaluation of scored examples.

Every metric here derives from confusion counts. ``confusion_counts`` gets the
counts of any number of score columns at any number of thresholds in a single
scan: each (score, threshold) pair is a handful of conditional counters in one
global aggregate, so rows are neither repeated per threshold nor shuffled by a
predictor key (a predictor may own a third of all rows); each task sends one
row of partial counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcast.functions.cleaning import decide_fail
from eventcast.operators.baselines import BASELINE_SCORES_CTE, split_with

COUNT_COLUMNS = ["tp", "fp", "fn", "tn"]
METRIC_COLUMNS = ["precision_fail", "recall_fail", "f1_fail"]


def validate_thresholds(thresholds: Sequence[float] | None) -> list[float]:
    """A threshold list must be non-empty with every value in [0, 1]."""
    if thresholds is None or len(thresholds) == 0:
        raise ValueError("threshold list is empty")
    out = [float(t) for t in thresholds]
    bad = [t for t in out if not 0.0 <= t <= 1.0]
    if bad:
        raise ValueError(f"thresholds must lie in [0, 1], got {bad}")
    return out


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def with_fail_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of the fail class to tp/fp/fn columns.

    F1 is 2tp / (2tp + fp + fn), which equals the harmonic mean without
    rounding differences; every ratio is 0 when its denominator is 0.
    """
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {
            "precision_fail": _ratio(tp, tp + fp),
            "recall_fail": _ratio(tp, tp + fn),
            "f1_fail": _ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_counts(
    scored: DataFrame,
    scores: Mapping[str, str] | str,
    thresholds: Sequence[float],
    label: str = "y_t1",
) -> DataFrame:
    """Counts for each (predictor, threshold position) in one scan.

    ``scores`` maps predictor names to score columns (a single column name
    means one predictor named after it). Returns predictor, position,
    threshold, tp, fp, fn, tn and n.
    """
    score_map = {scores: scores} if isinstance(scores, str) else dict(scores)
    ts = [float(t) for t in thresholds]
    y = F.col(label) == 1
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    entries: list[Column] = []
    for pi, (name, col) in enumerate(score_map.items()):
        for ti, t in enumerate(ts):
            d = decide_fail(F.col(col), t)
            tag = f"_{pi}_{ti}"
            aggs += [
                F.count_if(d & y).alias("tp" + tag),
                F.count_if(d & ~y).alias("fp" + tag),
                F.count_if(~d & y).alias("fn" + tag),
                F.count_if(~d & ~y).alias("tn" + tag),
            ]
            entries.append(
                F.struct(
                    F.lit(name).alias("predictor"),
                    F.lit(ti).alias("position"),
                    F.lit(t).alias("threshold"),
                    *[F.col(c + tag).alias(c) for c in COUNT_COLUMNS],
                    F.col("n").alias("n"),
                )
            )
    wide = scored.where(F.col(label).isNotNull()).agg(*aggs)
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float], score: str = "p_fail") -> DataFrame:
    """Metrics at each listed threshold, in the caller's order with repeats."""
    ts = validate_thresholds(thresholds)
    counts = confusion_counts(scored, score, ts)
    return with_fail_metrics(counts).select("position", "threshold", *COUNT_COLUMNS, *METRIC_COLUMNS)


def threshold_metrics(scored: DataFrame, threshold: float = 0.5, score: str = "p_fail") -> DataFrame:
    """Fail-class precision, recall and F1 at one threshold (one row)."""
    return threshold_sweep(scored, [threshold], score).drop("position")


def mark_best(sweep: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Flag ``is_best`` on the first position holding the highest F1.

    The window runs over sweep rows — one per listed threshold — never over
    examples.
    """
    w = Window.orderBy(F.col("f1_fail").desc(), F.col("position").asc())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col("f1_fail").desc(), F.col("position").asc())
    return sweep.withColumn("is_best", F.row_number().over(w) == 1)


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the highest F1; the lowest position wins a tie.

    It is reported for information and never changes the working threshold.
    """
    return sweep.orderBy(F.col("f1_fail").desc(), F.col("position").asc()).limit(1)


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, score: str = "p_fail") -> DataFrame:
    """Two rows, truth ``true_ok(A)`` and ``true_fail(BC+)``, with the counts
    decided not fail (``pred_ok``) and fail (``pred_fail``)."""
    c = confusion_counts(scored, score, [threshold])
    return c.select(
        F.explode(
            F.array(
                F.struct(F.lit("true_ok(A)").alias("truth"), F.col("tn").alias("pred_ok"), F.col("fp").alias("pred_fail")),
                F.struct(F.lit("true_fail(BC+)").alias("truth"), F.col("fn").alias("pred_ok"), F.col("tp").alias("pred_fail")),
            )
        ).alias("r")
    ).select("r.*")


def class_report(scored: DataFrame, threshold: float = 0.5, score: str = "p_fail") -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and
    support-weighted means, with accuracy on every row.

    Classes are 0 and 1 where they occur among the labels or the decisions.
    """
    c = confusion_counts(scored, score, [threshold])
    tp, fp, fn, tn = (F.col(x) for x in COUNT_COLUMNS)

    def cls(label: str, correct: Column, decided: Column, truly: Column, present: Column) -> Column:
        p = _ratio(correct, decided)
        r = _ratio(correct, truly)
        f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        return F.struct(
            F.lit(label).alias("label"),
            p.alias("precision"),
            r.alias("recall"),
            f1.alias("f1"),
            truly.cast("long").alias("support"),
            present.alias("present"),
        )

    per_class = c.select(
        F.array(
            cls("0", tn, tn + fn, tn + fp, (tn + fp + fn) > 0),
            cls("1", tp, tp + fp, tp + fn, (tp + fp + fn) > 0),
        ).alias("classes"),
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
        F.col("n"),
    ).select(F.filter("classes", lambda s: s["present"]).alias("classes"), "accuracy", "n")

    def mean_of(field: str, weighted: bool) -> Column:
        if weighted:
            num = F.aggregate("classes", F.lit(0.0), lambda acc, s: acc + s[field] * s["support"])
            return _ratio(num, F.col("n"))
        total = F.aggregate("classes", F.lit(0.0), lambda acc, s: acc + s[field])
        return _ratio(total, F.size("classes"))

    def avg_row(label: str, weighted: bool) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            mean_of("precision", weighted).alias("precision"),
            mean_of("recall", weighted).alias("recall"),
            mean_of("f1", weighted).alias("f1"),
            F.col("n").alias("support"),
            F.lit(True).alias("present"),
        )

    rows = per_class.select(
        F.concat("classes", F.array(avg_row("macro avg", False), avg_row("weighted avg", True))).alias("rows"),
        "accuracy",
    )
    return rows.select(F.explode("rows").alias("r"), "accuracy").select(
        "r.label", "r.precision", "r.recall", "r.f1", "r.support", "accuracy"
    )


def calibration_table(scored: DataFrame, bins: int = 10, score: str = "p_fail") -> DataFrame:
    """Mean score against observed fail rate in equal-width score bins over
    [0, 1]; the last bin is closed. Null and NaN scores are left out."""
    p = F.col(score)
    valid = scored.where(p.isNotNull() & ~F.isnan(p) & (p >= 0.0) & (p <= 1.0))
    b = F.least(F.floor(p * bins).cast("int"), F.lit(bins - 1))
    return (
        valid.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(p).alias("mean_p_fail"),
            F.avg(F.col("y_t1").cast("double")).alias("fail_rate"),
        )
    )


def score_counts(wide: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """(predictor, p_fail, y_t1, n) from one score column per predictor.

    Equal score combinations are counted before the columns become rows, so
    that examples are never copied per predictor.
    """
    groups = wide.groupBy("y_t1", *predictors).agg(F.count(F.lit(1)).alias("n"))
    return groups.unpivot(["y_t1", "n"], list(predictors), "predictor", "p_fail")


def _with_n(long_scores: DataFrame) -> DataFrame:
    return long_scores if "n" in long_scores.columns else long_scores.withColumn("n", F.lit(1))


def ranking_quality(long_scores: DataFrame, blocks: int = 4096, predictors: Sequence[str] = ()) -> DataFrame:
    """ROC AUC (ties count one half) and average precision per predictor.

    Input: predictor, y_t1, p_fail. The examples first collapse to a histogram
    of (predictor, score) → positives, negatives. Cumulative counts over the
    score order come from a two-level scan: scores fall into fixed-width value
    blocks, block totals are accumulated over the few blocks, and a window
    inside each block adds the rest. No window ever holds more than one block
    of distinct scores.
    """
    p = F.col("p_fail")
    valid = _with_n(long_scores).where(p.isNotNull() & ~F.isnan(p) & F.col("y_t1").isNotNull())
    hist = valid.groupBy("predictor", "p_fail").agg(
        F.sum(F.when(F.col("y_t1") == 1, F.col("n")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("y_t1") != 1, F.col("n")).otherwise(0)).alias("neg"),
    )
    block = F.floor(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)) * blocks).cast("int")
    hist = hist.withColumn("block", block)
    block_totals = hist.groupBy("predictor", "block").agg(
        F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg")
    )
    # Counts in strictly higher blocks (scores are ranked high to low).
    wb = Window.partitionBy("predictor").orderBy(F.col("block").desc())
    above = block_totals.select(
        "predictor",
        "block",
        (F.sum("bpos").over(wb) - F.col("bpos")).alias("pos_above_block"),
        (F.sum("bneg").over(wb) - F.col("bneg")).alias("neg_above_block"),
    )
    wi = Window.partitionBy("predictor", "block").orderBy(F.col("p_fail").desc())
    cum = (
        hist.join(F.broadcast(above), ["predictor", "block"])
        .withColumn("cum_pos", F.col("pos_above_block") + F.sum("pos").over(wi))
        .withColumn("cum_neg", F.col("neg_above_block") + F.sum("neg").over(wi))
    )
    totals = hist.groupBy("predictor").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    per_score = cum.join(F.broadcast(totals), "predictor").select(
        "predictor",
        "n_pos",
        "n_neg",
        (F.col("pos") * (F.col("n_neg") - F.col("cum_neg") + 0.5 * F.col("neg"))).alias("auc_part"),
        (
            F.try_divide(F.col("pos").cast("double"), F.col("n_pos"))
            * F.try_divide(F.col("cum_pos").cast("double"), F.col("cum_pos") + F.col("cum_neg"))
        ).alias("ap_part"),
    )
    quality = per_score.groupBy("predictor").agg(
        F.max("n_pos").cast("long").alias("n_pos"),
        F.max("n_neg").cast("long").alias("n_neg"),
        F.when(
            (F.max("n_pos") > 0) & (F.max("n_neg") > 0),
            F.sum("auc_part") / (F.max("n_pos").cast("double") * F.max("n_neg")),
        ).alias("roc_auc"),
        F.when(F.max("n_pos") > 0, F.sum("ap_part")).alias("average_precision"),
    )
    if not predictors:
        return quality
    # A named predictor without any scored example still gets its row.
    names = long_scores.sparkSession.createDataFrame([(p,) for p in predictors], "predictor string")
    return names.join(quality, "predictor", "left").fillna(0, ["n_pos", "n_neg"])


def sweep_requests(long_scores: DataFrame, requests: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Validate each requested threshold list and sweep its predictor's scores.

    ``long_scores`` holds predictor, p_fail and y_t1; ``requests`` holds
    request_id, model_key, thresholds. Requests for other predictors are
    ignored. An invalid list (null, empty, or a value outside [0, 1]) gives one
    row with ``valid`` false and null metrics; a valid one gives a row per
    element in list order, with ``is_best`` on the first highest F1.

    Scores first collapse to a (predictor, score, label) histogram — a
    baseline has only a few distinct scores — and the thresholds are matched
    against that histogram, never against examples.
    """
    hist = _with_n(long_scores).groupBy("predictor", "p_fail", "y_t1").agg(F.sum("n").alias("n"))
    reqs = requests.where(F.col("model_key").isin(*predictors))
    valid = (
        F.col("thresholds").isNotNull()
        & (F.size("thresholds") > 0)
        & F.forall("thresholds", lambda t: t.isNotNull() & (t >= 0.0) & (t <= 1.0))
    )
    reqs = reqs.withColumn("valid", F.coalesce(valid, F.lit(False)))
    invalid_rows = reqs.where(~F.col("valid")).select(
        "request_id",
        "model_key",
        "valid",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("double").alias("threshold"),
        *[F.lit(None).cast("double").alias(c) for c in METRIC_COLUMNS],
        F.lit(None).cast("boolean").alias("is_best"),
    )
    points = reqs.where("valid").select(
        "request_id", "model_key", "valid", F.posexplode("thresholds").alias("position", "threshold")
    )
    d = decide_fail(F.col("p_fail"), F.col("threshold"))
    y = F.col("y_t1") == 1
    counts = (
        points.join(hist, points["model_key"] == hist["predictor"], "left")
        .groupBy("request_id", "model_key", "valid", "position", "threshold")
        .agg(
            F.coalesce(F.sum(F.when(d & y, F.col("n"))), F.lit(0)).alias("tp"),
            F.coalesce(F.sum(F.when(d & ~y, F.col("n"))), F.lit(0)).alias("fp"),
            F.coalesce(F.sum(F.when(~d & y, F.col("n"))), F.lit(0)).alias("fn"),
        )
    )
    swept = mark_best(with_fail_metrics(counts), ["request_id"]).select(
        "request_id", "model_key", "valid", F.col("position").cast("int"), "threshold", *METRIC_COLUMNS, "is_best"
    )
    return swept.unionByName(invalid_rows)


# Reference SQL (DuckDB dialect) for the metric queries over the baselines'
# test-side scores; builds on the baseline CTEs.
def _scores_with(*ctes: str) -> str:
    return split_with(BASELINE_SCORES_CTE, *ctes)


def _counts_sql(source: str, points: str, group: str = "") -> str:
    """tp/fp/fn/tn per threshold point of ``points`` (position, threshold)."""
    extra = f"{group}, " if group else ""
    return f"""SELECT {extra}v.position, v.threshold,
       count(*) FILTER (WHERE s.p_fail >= v.threshold AND s.y_t1 = 1) AS tp,
       count(*) FILTER (WHERE s.p_fail >= v.threshold AND s.y_t1 = 0) AS fp,
       count(*) FILTER (WHERE NOT (s.p_fail >= v.threshold) AND s.y_t1 = 1) AS fn,
       count(*) FILTER (WHERE NOT (s.p_fail >= v.threshold) AND s.y_t1 = 0) AS tn,
       count(*) AS n
FROM {source} s CROSS JOIN ({points}) v
GROUP BY {extra}v.position, v.threshold"""


_RATIOS = """coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision_fail,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall_fail,
       coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1_fail"""

_SWEEP_POINTS = (
    "SELECT * FROM (VALUES (0, CAST(0.5 AS DOUBLE)), (1, CAST(0.7 AS DOUBLE)), (2, CAST(0.15 AS DOUBLE)),"
    " (3, CAST(0.2 AS DOUBLE)), (4, CAST(0.5 AS DOUBLE))) t(position, threshold)"
)
_WORKING_POINT = "SELECT * FROM (VALUES (0, CAST(0.5 AS DOUBLE))) t(position, threshold)"
_COMPARISON_POINTS = "SELECT * FROM (VALUES (0, CAST(0.5 AS DOUBLE)), (1, CAST(0.7 AS DOUBLE))) t(position, threshold)"

THRESHOLD_METRICS_SQL = _scores_with(f"c AS ({_counts_sql('cond_scores', _WORKING_POINT)})") + (
    f"SELECT threshold, tp, fp, fn, tn, {_RATIOS} FROM c"
)

THRESHOLD_SWEEP_SQL = _scores_with(f"c AS ({_counts_sql('cond_scores', _SWEEP_POINTS)})") + (
    f"SELECT CAST(position AS INTEGER) AS position, threshold, tp, fp, fn, tn, {_RATIOS} FROM c"
)

BEST_THRESHOLD_SQL = THRESHOLD_SWEEP_SQL + "\nORDER BY f1_fail DESC, position ASC LIMIT 1"

CONFUSION_MATRIX_SQL = _scores_with(f"c AS ({_counts_sql('cond_scores', _WORKING_POINT)})") + """SELECT 'true_ok(A)' AS truth, tn AS pred_ok, fp AS pred_fail FROM c
UNION ALL
SELECT 'true_fail(BC+)', fn, tp FROM c"""

CLASS_REPORT_SQL = _scores_with(
    f"c AS ({_counts_sql('cond_scores', _WORKING_POINT)})",
    """k AS (
  SELECT '0' AS label, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) AS precision,
         coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0.0) AS recall, tn + fp AS support, n,
         CAST(tp + tn AS DOUBLE) / nullif(n, 0) AS accuracy, tn + fp + fn > 0 AS present FROM c
  UNION ALL
  SELECT '1', coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0),
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0), tp + fn, n,
         CAST(tp + tn AS DOUBLE) / nullif(n, 0), tp + fp + fn > 0 FROM c
)""",
    """r AS (
  SELECT label, precision, recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, support, n, accuracy
  FROM k WHERE present
)""",
) + """SELECT label, precision, recall, f1, support, accuracy FROM r
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), max(n), max(accuracy) FROM r
UNION ALL
SELECT 'weighted avg', sum(precision * support) / max(n), sum(recall * support) / max(n),
       sum(f1 * support) / max(n), max(n), max(accuracy) FROM r"""

CALIBRATION_TABLE_SQL = _scores_with() + """SELECT CAST(least(floor(p_fail * 10), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(p_fail) AS mean_p_fail, avg(CAST(y_t1 AS DOUBLE)) AS fail_rate
FROM cond_scores WHERE p_fail IS NOT NULL AND NOT isnan(p_fail) AND p_fail BETWEEN 0 AND 1
GROUP BY 1"""

BASELINE_METRICS_SQL = _scores_with(
    f"c AS ({_counts_sql('long_scores', _WORKING_POINT, 'predictor')})"
) + f"""SELECT predictor, threshold, n AS n_test, tp, fp, fn, tn, {_RATIOS}
FROM c WHERE predictor IN ('always_a', 'persistence')"""

BASELINE_COMPARISON_SQL = _scores_with(
    f"c AS ({_counts_sql('long_scores', _COMPARISON_POINTS, 'predictor')})"
) + f"SELECT predictor, threshold, {_RATIOS} FROM c"

ROC_PR_AUC_SQL = _scores_with(
    """h AS (
  SELECT predictor, p_fail, count(*) FILTER (WHERE y_t1 = 1) AS pos, count(*) FILTER (WHERE y_t1 = 0) AS neg
  FROM long_scores GROUP BY predictor, p_fail
)""",
    """cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY predictor ORDER BY p_fail DESC) AS cum_pos,
         sum(neg) OVER (PARTITION BY predictor ORDER BY p_fail DESC) AS cum_neg,
         sum(pos) OVER (PARTITION BY predictor) AS n_pos, sum(neg) OVER (PARTITION BY predictor) AS n_neg
  FROM h
)""",
) + """SELECT predictor, CAST(max(n_pos) AS BIGINT) AS n_pos, CAST(max(n_neg) AS BIGINT) AS n_neg,
       CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
            THEN sum(pos * (n_neg - cum_neg + 0.5 * neg)) / (max(n_pos) * max(n_neg)) END AS roc_auc,
       CASE WHEN max(n_pos) > 0 THEN sum(CAST(pos AS DOUBLE) / n_pos * cum_pos / (cum_pos + cum_neg)) END
           AS average_precision
FROM cum GROUP BY predictor"""

BASELINE_SWEEP_REQUESTS_SQL = _scores_with(
    """req AS (
  SELECT request_id, model_key, thresholds,
         coalesce(thresholds IS NOT NULL AND len(thresholds) > 0 AND list_count(thresholds) = len(thresholds)
                  AND list_min(thresholds) >= 0 AND list_max(thresholds) <= 1, false) AS valid
  FROM threshold_lists WHERE model_key IN ('always_a', 'persistence', 'conditional_rate')
)""",
    """pts AS (
  SELECT request_id, model_key, CAST(generate_subscripts(thresholds, 1) - 1 AS INTEGER) AS position,
         unnest(thresholds) AS threshold
  FROM req WHERE valid
)""",
    """c AS (
  SELECT p.request_id, p.model_key, p.position, p.threshold,
         count(*) FILTER (WHERE s.p_fail >= p.threshold AND s.y_t1 = 1) AS tp,
         count(*) FILTER (WHERE s.p_fail >= p.threshold AND s.y_t1 = 0) AS fp,
         count(*) FILTER (WHERE NOT (s.p_fail >= p.threshold) AND s.y_t1 = 1) AS fn
  FROM pts p LEFT JOIN long_scores s ON s.predictor = p.model_key
  GROUP BY p.request_id, p.model_key, p.position, p.threshold
)""",
    f"m AS (SELECT *, {_RATIOS} FROM c)",
) + """SELECT request_id, model_key, true AS valid, position, threshold, precision_fail, recall_fail, f1_fail,
       row_number() OVER (PARTITION BY request_id ORDER BY f1_fail DESC, position ASC) = 1 AS is_best
FROM m
UNION ALL
SELECT request_id, model_key, false, NULL, NULL, NULL, NULL, NULL, NULL FROM req WHERE NOT valid"""
