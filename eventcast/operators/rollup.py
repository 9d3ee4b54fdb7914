"""From raw violation rows to one event per entity and visit day.

``clean_observations`` types each raw row; ``event_rollup`` groups the cleaned
rows by (entity, day). The grouping shuffles on both keys, so a business with a
huge number of rows still spreads over many reducers (one per visit day), and
the partial aggregate on the map side collapses the rows of a visit before
anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcast.functions.cleaning import (
    clean_grade,
    has_violation,
    is_critical,
    lenient_number,
    strict_day,
)
from eventcast.spec import DEFAULT_SPEC, EventSpec

CLEAN_COLUMNS = [
    "row_seq",
    "camis",
    "inspection_date",
    "inspection_type",
    "grade",
    "score",
    "has_violation",
    "is_critical",
]


def _field_type(df: DataFrame, name: str) -> T.DataType | None:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    return None


def clean_observations(raw: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Type every raw row: visit day, letter grade, numeric score, and flags.

    Columns the source lacks get the documented defaults: no grade or score
    column gives nulls, no violation-code column makes every row a violation,
    no critical-flag column makes no row critical, no type column gives null
    types. The entity key and the visit type are kept as given.
    """
    cols = set(raw.columns)
    for name in (spec.row_order, spec.entity, spec.date):
        if name not in cols:
            raise ValueError(f"raw log lacks required column {name!r}")

    def present(name: str) -> bool:
        return name in cols

    event_type: Column = (
        F.col(spec.event_type).cast("string") if present(spec.event_type) else F.lit(None).cast("string")
    )
    grade: Column = (
        clean_grade(F.col(spec.grade), spec.valid_grades)
        if present(spec.grade)
        else F.lit(None).cast("string")
    )
    score: Column = (
        lenient_number(F.col(spec.score), _field_type(raw, spec.score))
        if present(spec.score)
        else F.lit(None).cast("double")
    )
    violation: Column = (
        has_violation(F.col(spec.violation_code)) if present(spec.violation_code) else F.lit(True)
    )
    critical: Column = (
        is_critical(F.col(spec.critical_flag), spec.critical_value)
        if present(spec.critical_flag)
        else F.lit(False)
    )
    return raw.select(
        F.col(spec.row_order).cast("bigint").alias("row_seq"),
        F.col(spec.entity).alias("camis"),
        strict_day(F.col(spec.date), _field_type(raw, spec.date)).alias("inspection_date"),
        event_type.alias("inspection_type"),
        grade.alias("grade"),
        score.alias("score"),
        violation.alias("has_violation"),
        critical.alias("is_critical"),
    )


def _first_non_null(value: str, order: str = "row_seq") -> Column:
    """Value of the lowest-ordered row where ``value`` is not null.

    Masking the ordering where the value is null makes ``min_by`` skip those
    rows; the result does not depend on how rows are partitioned.
    """
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def rollup_cleaned(clean: DataFrame) -> DataFrame:
    """Group cleaned rows into events; null keys form groups of their own."""
    return clean.groupBy(
        F.col("camis"), F.col("inspection_date").alias("inspection_date_t")
    ).agg(
        _first_non_null("inspection_type").alias("inspection_type"),
        _first_non_null("grade").alias("grade_t"),
        _first_non_null("score").alias("score_t"),
        F.count_if(F.col("has_violation")).alias("n_violations_t"),
        F.count_if(F.col("is_critical")).alias("n_critical_violations_t"),
    )


def event_rollup(raw: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """One event per (entity, visit day) with first non-null type, grade and
    score in row order, and violation and critical counts (repeats count again).

    Different visit types on one day merge into one event.
    """
    return rollup_cleaned(clean_observations(raw, spec))


# Reference SQL (DuckDB dialect) over a view named ``inspection_rows``; the
# tests run it beside the DataFrame code. The white-space class matches
# UNICODE_SPACE in the cleaning functions.
_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

CLEAN_ROWS_CTE = rf"""clean AS (
  SELECT row_seq, camis,
         CASE WHEN regexp_full_match(inspection_date, '\d{{4}}-\d{{2}}-\d{{2}}(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?)?')
              THEN CAST(try_strptime(substr(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) END AS inspection_date,
         inspection_type,
         CASE WHEN g IN ('A', 'B', 'C') THEN g END AS grade,
         CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(s AS DOUBLE)
              WHEN lower(s) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
              WHEN lower(s) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) END AS score,
         violation_code IS NOT NULL AS has_violation,
         coalesce(upper(critical_flag) = 'CRITICAL', false) AS is_critical
  FROM (SELECT *,
               upper(regexp_replace(grade, '^{_WS}+|{_WS}+$', '', 'g')) AS g,
               regexp_replace(score, '^{_WS}+|{_WS}+$', '', 'g') AS s
        FROM inspection_rows) r
)"""

EVENTS_CTE = """events AS (
  SELECT camis, inspection_date AS inspection_date_t,
         arg_min(inspection_type, row_seq) FILTER (WHERE inspection_type IS NOT NULL) AS inspection_type,
         arg_min(grade, row_seq) FILTER (WHERE grade IS NOT NULL) AS grade_t,
         arg_min(score, row_seq) FILTER (WHERE score IS NOT NULL) AS score_t,
         count(*) FILTER (WHERE has_violation) AS n_violations_t,
         count(*) FILTER (WHERE is_critical) AS n_critical_violations_t
  FROM clean GROUP BY camis, inspection_date
)"""

CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_ROWS_CTE}\nSELECT * FROM clean"

EVENT_ROLLUP_SQL = f"WITH {CLEAN_ROWS_CTE},\n{EVENTS_CTE}\nSELECT * FROM events"

EVENT_ROLLUP_SPARSE_SCHEMA_SQL = """WITH clean AS (
  SELECT row_seq, camis, inspection_type,
         CASE WHEN regexp_full_match(inspection_date, '\\d{4}-\\d{2}-\\d{2}(T\\d\\d:\\d\\d(:\\d\\d(\\.\\d+)?)?(Z|[+-]\\d\\d:?\\d\\d)?)?')
              THEN CAST(try_strptime(substr(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) END AS inspection_date
  FROM inspection_rows
)
SELECT camis, inspection_date AS inspection_date_t,
       arg_min(inspection_type, row_seq) FILTER (WHERE inspection_type IS NOT NULL) AS inspection_type,
       CAST(NULL AS VARCHAR) AS grade_t,
       CAST(NULL AS DOUBLE) AS score_t,
       count(*) AS n_violations_t,
       CAST(0 AS BIGINT) AS n_critical_violations_t
FROM clean GROUP BY camis, inspection_date"""
