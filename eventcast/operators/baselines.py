"""Baseline predictors of the next grade, each giving a fail probability ``p_fail``.

The baselines look only at an example's own columns, or at a per-grade rate
table fitted on the training side. Grades are cleaned to a fixed set of
letters, so that table holds at most one row per valid grade and is always
safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.operators.split import QUANTILE_SPLIT_CTE, examples_with
from eventcast.spec import DEFAULT_SPEC, EventSpec

KEY = ["camis", "inspection_date_t"]


def _scored(df: DataFrame, p_fail) -> DataFrame:
    return df.select(*KEY, "y_t1", p_fail.cast("double").alias("p_fail"))


def always_a_scores(test: DataFrame) -> DataFrame:
    """Constant baseline: every example is predicted to pass (``p_fail = 0``)."""
    return _scored(test, F.lit(0.0))


def persistence_p_fail(spec: EventSpec = DEFAULT_SPEC):
    """1.0 when the current grade fails; for an ungraded event, when the
    previous event's grade fails. The fallback goes back one event only."""
    last = F.coalesce(F.col("grade_t"), F.col("prev_grade"))
    return F.when(last.isin(*spec.fail_grades), F.lit(1.0)).otherwise(F.lit(0.0))


def persistence_scores(test: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Persistence baseline: the grade just seen will be seen again."""
    return _scored(test, persistence_p_fail(spec))


def last_observed_grade_scores(test: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Persistence over the latest known grade up to this event, with no
    look-back limit; needs the ``last_known_grade`` history column."""
    p = F.when(F.col("last_known_grade").isin(*spec.fail_grades), F.lit(1.0)).otherwise(F.lit(0.0))
    return _scored(test, p)


def conditional_rates(train: DataFrame) -> DataFrame:
    """Training fail rate per current grade, and the overall training rate.

    One aggregate over the training side gives one row per grade (a null grade
    included); the overall row is summed from those few rows.
    """
    per_grade = train.groupBy("grade_t").agg(
        F.count(F.lit(1)).alias("n_train"), F.sum(F.col("y_t1").cast("long")).alias("fails")
    )
    grades = per_grade.where(F.col("grade_t").isNotNull()).select(
        F.lit("grade").alias("kind"),
        "grade_t",
        "n_train",
        (F.col("fails") / F.col("n_train")).alias("fail_rate"),
    )
    overall = per_grade.agg(
        F.coalesce(F.sum("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.sum("fails") / F.sum("n_train"), F.lit(0.0)).alias("fail_rate"),
    ).select(
        F.lit("overall").alias("kind"), F.lit(None).cast("string").alias("grade_t"), "n_train", "fail_rate"
    )
    return grades.unionByName(overall)


def add_conditional_rate(test: DataFrame, rates: DataFrame, name: str = "p_fail") -> DataFrame:
    """``test`` with column ``name``: its grade's training rate, or the overall
    rate for a null or unseen grade."""
    by_grade = rates.where(F.col("kind") == "grade").select(
        F.col("grade_t").alias("_rate_grade"), F.col("fail_rate").alias("_grade_rate")
    )
    overall = rates.where(F.col("kind") == "overall").select(F.col("fail_rate").alias("_overall_rate"))
    joined = test.join(
        F.broadcast(by_grade), test["grade_t"] == by_grade["_rate_grade"], "left"
    ).crossJoin(F.broadcast(overall))
    rate = F.coalesce(F.col("_grade_rate"), F.col("_overall_rate"), F.lit(0.0)).cast("double")
    return joined.withColumn(name, rate).drop("_rate_grade", "_grade_rate", "_overall_rate")


def conditional_rate_scores(test: DataFrame, rates: DataFrame) -> DataFrame:
    """Score each example with its grade's training fail rate."""
    return add_conditional_rate(test, rates).select(*KEY, "y_t1", "p_fail")


# Reference SQL (DuckDB dialect); builds on the split CTEs.
def split_with(*ctes: str) -> str:
    """WITH clause defining everything up to the quantile split, then ``ctes``."""
    return examples_with(QUANTILE_SPLIT_CTE, *ctes)


RATES_CTE = """rates AS (
  SELECT 'grade' AS kind, grade_t, count(*) AS n_train, avg(y_t1) AS fail_rate
  FROM split WHERE side = 'train' AND grade_t IS NOT NULL GROUP BY grade_t
  UNION ALL
  SELECT 'overall', NULL, count(*), coalesce(avg(y_t1), 0.0) FROM split WHERE side = 'train'
),
cond_scores AS (
  SELECT s.camis, s.inspection_date_t, s.y_t1,
         coalesce(g.fail_rate, (SELECT fail_rate FROM rates WHERE kind = 'overall'), 0.0) AS p_fail
  FROM split s LEFT JOIN rates g ON g.kind = 'grade' AND g.grade_t = s.grade_t
  WHERE s.side = 'test'
)"""

BASELINE_SCORES_CTE = RATES_CTE + """,
baseline_scores AS (
  SELECT s.camis, s.inspection_date_t, s.y_t1,
         CAST(0.0 AS DOUBLE) AS always_a,
         CASE WHEN coalesce(s.grade_t, s.prev_grade) IN ('B', 'C') THEN 1.0 ELSE 0.0 END AS persistence,
         c.p_fail AS conditional_rate
  FROM split s JOIN cond_scores c USING (camis, inspection_date_t)
  WHERE s.side = 'test'
),
long_scores AS (
  UNPIVOT baseline_scores ON always_a, persistence, conditional_rate INTO NAME predictor VALUE p_fail
)"""

ALWAYS_A_SCORES_SQL = split_with() + """SELECT camis, inspection_date_t, y_t1, CAST(0.0 AS DOUBLE) AS p_fail
FROM split WHERE side = 'test'"""

PERSISTENCE_SCORES_SQL = split_with() + """SELECT camis, inspection_date_t, y_t1,
       CASE WHEN coalesce(grade_t, prev_grade) IN ('B', 'C') THEN 1.0 ELSE 0.0 END AS p_fail
FROM split WHERE side = 'test'"""

LAST_OBSERVED_GRADE_SCORES_SQL = split_with() + """SELECT camis, inspection_date_t, y_t1,
       CASE WHEN last_known_grade IN ('B', 'C') THEN 1.0 ELSE 0.0 END AS p_fail
FROM split WHERE side = 'test'"""

CONDITIONAL_RATES_SQL = split_with(RATES_CTE) + "SELECT kind, grade_t, n_train, fail_rate FROM rates"

CONDITIONAL_RATE_SCORES_SQL = split_with(RATES_CTE) + "SELECT * FROM cond_scores"
