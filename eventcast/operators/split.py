"""Chronological train/test splits on the label (next-event) date, and checks
of the split.

The quantile cutoff is an exact, linearly interpolated percentile of label day
numbers. Spark's exact ``percentile`` keeps one counter per distinct value, and
label dates have only a few thousand distinct days, so the exact answer stays
cheap at any row count; each task pre-counts its days before the merge. The
cutoff is a one-row table, joined to the examples by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcast.functions.cleaning import day_number
from eventcast.operators.history import EXAMPLES_CTE, HISTORY_CTE, sql_with

LABEL_DAY = "label_day"


def _label_day(examples: DataFrame) -> DataFrame:
    return examples.withColumn(LABEL_DAY, day_number(F.col("inspection_date_t1")))


def split_at_date(examples: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Examples labelled before ``cutoff`` train, the rest test; an example
    without a label date is on neither side."""
    day = F.lit(str(cutoff)).cast("date")
    labelled = examples.where(F.col("inspection_date_t1").isNotNull())
    return labelled.withColumn(
        "side", F.when(F.col("inspection_date_t1") < day, "train").otherwise("test")
    ).withColumn("method", F.lit("time-cutoff"))


def quantile_cutoff(examples: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """One row: ``cutoff_day``, the interpolated ``1 - test_fraction`` quantile
    of label days since 1970-01-01 (null when no example has a label date)."""
    if not 0.0 < test_fraction < 1.0:
        raise ValueError("test_fraction must lie strictly between 0 and 1")
    return _label_day(examples).agg(
        F.percentile(F.col(LABEL_DAY).cast("double"), F.lit(1.0 - test_fraction)).alias("cutoff_day")
    )


def approx_cutoff(examples: DataFrame, test_fraction: float = 0.2, accuracy: int = 10000) -> DataFrame:
    """One row: an approximate quantile cutoff with its side sizes.

    ``percentile_approx`` keeps a bounded sketch per task instead of a counter
    per distinct value; with the default accuracy its rank error is at most
    ``n / accuracy``. The cutoff is always one of the label days.
    """
    labelled = _label_day(examples).where(F.col(LABEL_DAY).isNotNull())
    cutoff = labelled.agg(
        F.percentile_approx(F.col(LABEL_DAY), F.lit(1.0 - test_fraction), F.lit(accuracy))
        .cast("double")
        .alias("cutoff_day")
    )
    return (
        labelled.crossJoin(F.broadcast(cutoff))
        .agg(
            F.max("cutoff_day").alias("cutoff_day"),
            F.count_if(F.col(LABEL_DAY) < F.col("cutoff_day")).alias("n_train"),
            F.count_if(F.col(LABEL_DAY) >= F.col("cutoff_day")).alias("n_test"),
            F.count(F.lit(1)).alias("n_labelled"),
        )
    )


def with_side(examples: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Attach ``side`` ('train', 'test' or null) against a one-row cutoff table.

    Ties go to test. The cutoff table has one row, so it is broadcast.
    """
    j = _label_day(examples).crossJoin(F.broadcast(cutoff.select("cutoff_day")))
    side = (
        F.when(F.col(LABEL_DAY).isNull(), F.lit(None).cast("string"))
        .when(F.col(LABEL_DAY) < F.col("cutoff_day"), "train")
        .otherwise("test")
    )
    return j.withColumn("side", side)


def split_at_quantile(examples: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Examples on either side of the quantile cutoff, with ``side``,
    ``method`` and ``cutoff_day``; examples without a label date are dropped."""
    sided = with_side(examples, quantile_cutoff(examples, test_fraction))
    return (
        sided.where(F.col("side").isNotNull())
        .withColumn("method", F.lit("time-quantile"))
        .drop(LABEL_DAY)
    )


def split_summary(examples: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """One row describing the quantile split: cutoff, side sizes and positives.

    Examples are counted by label day once; the cutoff and both sides come from
    those few counts, whose shuffle Spark reuses.
    """
    days = _label_day(examples).groupBy(LABEL_DAY).agg(F.count("*").alias("n"), F.count_if(F.col("y_t1") == 1).alias("pos"))
    cutoff = days.agg(F.percentile(F.col(LABEL_DAY).cast("double"), F.lit(1.0 - test_fraction), F.col("n")).alias("cutoff_day"))
    sided = days.crossJoin(F.broadcast(cutoff))
    day, last = F.col(LABEL_DAY), F.col("cutoff_day")

    def total(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0)).cast("bigint")

    return sided.agg(
        F.max("cutoff_day").alias("cutoff_day"),
        total("n", day < last).alias("n_train"),
        total("n", day >= last).alias("n_test"),
        total("n", day.isNull()).alias("n_neither"),
        total("pos", day < last).alias("pos_train"),
        total("pos", day >= last).alias("pos_test"),
    ).select(
        F.lit("time-quantile").alias("method"),
        F.lit(float(test_fraction)).alias("test_fraction"),
        "cutoff_day",
        F.date_from_unix_date(F.floor("cutoff_day").cast("int")).alias("cutoff_date"),
        "n_train",
        "n_test",
        "n_neither",
        "pos_train",
        "pos_test",
    )


def split_entity_overlap(split: DataFrame) -> DataFrame:
    """How many entities have examples on the training side, the test side and both.

    Pre-aggregates to one row per entity (two flags), then counts.
    """
    per_entity = split.groupBy("camis").agg(
        F.max((F.col("side") == "train").cast("int")).alias("in_train"),
        F.max((F.col("side") == "test").cast("int")).alias("in_test"),
    )
    return per_entity.agg(
        F.count_if(F.col("in_train") == 1).alias("n_entities_train"),
        F.count_if(F.col("in_test") == 1).alias("n_entities_test"),
        F.count_if((F.col("in_train") == 1) & (F.col("in_test") == 1)).alias("n_entities_both"),
    )


def class_balance(split: DataFrame) -> DataFrame:
    """Examples, positives and fail rate per side; both sides always present."""
    counts = split.agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if((F.col("side") == "train") & (F.col("y_t1") == 1)).alias("p_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
        F.count_if((F.col("side") == "test") & (F.col("y_t1") == 1)).alias("p_test"),
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("side"), F.col("n_train").alias("n"), F.col("p_train").alias("positives")),
                F.struct(F.lit("test").alias("side"), F.col("n_test").alias("n"), F.col("p_test").alias("positives")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.withColumn(
        "positive_rate",
        F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("n").cast("double")), F.lit(0.0)),
    )


def grade_transitions(examples: DataFrame) -> DataFrame:
    """Counts of (current grade → next grade) and the share within each current grade.

    The share's window runs over the aggregated pairs, a handful of rows.
    """
    pairs = examples.groupBy("grade_t", "grade_t1").agg(F.count(F.lit(1)).alias("n_examples"))
    total = F.sum("n_examples").over(Window.partitionBy("grade_t"))
    return pairs.withColumn("share", F.col("n_examples") / total)


# Reference SQL (DuckDB dialect); builds on the history CTEs.
def examples_with(*ctes: str) -> str:
    """WITH clause defining clean, events, hist, examples and then ``ctes``."""
    return sql_with(HISTORY_CTE, EXAMPLES_CTE, *ctes)


LABEL_DAY_SQL = "date_diff('day', DATE '1970-01-01', inspection_date_t1)"

QUANTILE_SPLIT_CTE = f"""cut AS (
  SELECT quantile_cont(CAST({LABEL_DAY_SQL} AS DOUBLE), 0.8) AS cutoff_day FROM examples
),
split AS (
  SELECT e.*, c.cutoff_day,
         CASE WHEN {LABEL_DAY_SQL} < c.cutoff_day THEN 'train' ELSE 'test' END AS side
  FROM examples e CROSS JOIN cut c WHERE e.inspection_date_t1 IS NOT NULL
)"""

SPLIT_AT_DATE_SQL = examples_with() + """SELECT camis, inspection_date_t,
       CASE WHEN inspection_date_t1 < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS side,
       'time-cutoff' AS method
FROM examples WHERE inspection_date_t1 IS NOT NULL"""

SPLIT_AT_QUANTILE_SQL = examples_with(QUANTILE_SPLIT_CTE) + """SELECT camis, inspection_date_t, side,
       'time-quantile' AS method FROM split"""

SPLIT_SUMMARY_SQL = examples_with(QUANTILE_SPLIT_CTE) + """SELECT 'time-quantile' AS method,
       CAST(0.2 AS DOUBLE) AS test_fraction,
       (SELECT cutoff_day FROM cut) AS cutoff_day,
       CAST(DATE '1970-01-01' + CAST(floor((SELECT cutoff_day FROM cut)) AS INTEGER) AS DATE) AS cutoff_date,
       (SELECT count(*) FROM split WHERE side = 'train') AS n_train,
       (SELECT count(*) FROM split WHERE side = 'test') AS n_test,
       (SELECT count(*) FROM examples WHERE inspection_date_t1 IS NULL) AS n_neither,
       (SELECT count(*) FROM split WHERE side = 'train' AND y_t1 = 1) AS pos_train,
       (SELECT count(*) FROM split WHERE side = 'test' AND y_t1 = 1) AS pos_test"""

SPLIT_ENTITY_OVERLAP_SQL = examples_with(QUANTILE_SPLIT_CTE) + """SELECT
       count(DISTINCT camis) FILTER (WHERE side = 'train') AS n_entities_train,
       count(DISTINCT camis) FILTER (WHERE side = 'test') AS n_entities_test,
       (SELECT count(*) FROM (SELECT camis FROM split GROUP BY camis
                              HAVING count(*) FILTER (WHERE side = 'train') > 0
                                 AND count(*) FILTER (WHERE side = 'test') > 0)) AS n_entities_both
FROM split"""

CLASS_BALANCE_SQL = examples_with(QUANTILE_SPLIT_CTE) + """SELECT s.side,
       count(x.side) AS n,
       count(*) FILTER (WHERE x.y_t1 = 1) AS positives,
       coalesce(CAST(count(*) FILTER (WHERE x.y_t1 = 1) AS DOUBLE) / nullif(count(x.side), 0), 0.0) AS positive_rate
FROM (VALUES ('train'), ('test')) s(side) LEFT JOIN split x ON x.side = s.side
GROUP BY s.side"""

GRADE_TRANSITIONS_SQL = examples_with() + """SELECT grade_t, grade_t1, count(*) AS n_examples,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY grade_t) AS share
FROM examples GROUP BY grade_t, grade_t1"""
