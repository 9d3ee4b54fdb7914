"""Row-level steps before the roll-up: projection onto the wanted source
columns, the look-back filter, and validation of raw values for quarantine.

All three are narrow (no shuffle). The projection is what keeps business
names, districts and load times from ever reaching a later stage; selecting
columns explicitly also lets the Parquet scan read only those columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.functions.cleaning import clean_grade, lenient_number, lookback_bound, strict_day
from eventcast.operators.rollup import CLEAN_ROWS_CTE
from eventcast.spec import DEFAULT_SPEC, EventSpec


def source_projection(raw: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """The row order and those wanted columns the source has, values unchanged."""
    present = [c for c in spec.wanted_columns if c in raw.columns]
    keep = ([spec.row_order] if spec.row_order in raw.columns else []) + present
    return raw.select(*keep)


def lookback_filter(
    raw: DataFrame, as_of: str | dt.date, years: int, spec: EventSpec = DEFAULT_SPEC
) -> DataFrame:
    """Projected rows visited on or after the look-back bound.

    The bound is the as-of day's month and day ``years`` earlier (29 February
    becomes 28 February). Rows without a readable visit day are dropped.
    """
    bound = lookback_bound(F.lit(str(as_of)).cast("date"), years)
    day = strict_day(F.col(spec.date), raw.schema[spec.date].dataType)
    return source_projection(raw, spec).where(day >= bound)


def lookback_since(as_of: str | dt.date, years: int) -> dt.date:
    """The look-back bound as a Python date, for request parameters."""
    d = dt.date.fromisoformat(str(as_of))
    y = d.year - int(years)
    try:
        return d.replace(year=y)
    except ValueError:
        return d.replace(year=y, day=28)


def raw_type_validation(raw: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per raw row and failed check, for a quarantine table.

    Checks: missing key, missing date, unreadable date, unreadable score,
    grade outside the valid letters. Failing rows stay in the main flow, where
    cleaning turns these values null.
    """
    date_type = raw.schema[spec.date].dataType
    score_raw = F.col(spec.score) if spec.score in raw.columns else F.lit(None).cast("string")
    grade_raw = F.col(spec.grade) if spec.grade in raw.columns else F.lit(None).cast("string")
    score_type = raw.schema[spec.score].dataType if spec.score in raw.columns else None

    def check(column: str, problem: str, failed, value):
        return F.when(
            failed,
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(problem).alias("problem"),
                value.cast("string").alias("raw_value"),
            ),
        )

    checks = F.array(
        check("camis", "missing_key", F.col(spec.entity).isNull(), F.lit(None)),
        check("inspection_date", "missing_date", F.col(spec.date).isNull(), F.lit(None)),
        check(
            "inspection_date",
            "bad_date",
            F.col(spec.date).isNotNull() & strict_day(F.col(spec.date), date_type).isNull(),
            F.col(spec.date),
        ),
        check("score", "bad_score", score_raw.isNotNull() & lenient_number(score_raw, score_type).isNull(), score_raw),
        check("grade", "bad_grade", grade_raw.isNotNull() & clean_grade(grade_raw, spec.valid_grades).isNull(), grade_raw),
    )
    failed = F.filter(checks, lambda c: c.isNotNull())
    return (
        raw.select(F.col(spec.row_order).alias("row_seq"), F.explode(failed).alias("c"))
        .select("row_seq", "c.column_name", "c.problem", "c.raw_value")
    )


# Reference SQL (DuckDB dialect) over a view named ``inspection_rows``.
_RAW_COLUMNS = (
    "row_seq, camis, inspection_date, inspection_type, grade, score, "
    "violation_code, violation_description, critical_flag"
)
_DAY = (
    "CASE WHEN regexp_full_match(inspection_date, '\\d{4}-\\d{2}-\\d{2}(T\\d\\d:\\d\\d(:\\d\\d(\\.\\d+)?)?(Z|[+-]\\d\\d:?\\d\\d)?)?') "
    "THEN CAST(try_strptime(substr(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

SOURCE_PROJECTION_SQL = f"SELECT {_RAW_COLUMNS} FROM inspection_rows"

LOOKBACK_FILTER_SQL = f"SELECT {_RAW_COLUMNS} FROM inspection_rows WHERE {_DAY} >= DATE '2023-01-01'"

RAW_TYPE_VALIDATION_SQL = f"""WITH {CLEAN_ROWS_CTE},
r AS (
  SELECT row_seq, camis, inspection_date, grade, score, {_DAY} AS day FROM inspection_rows
)
SELECT row_seq, 'camis' AS column_name, 'missing_key' AS problem, CAST(NULL AS VARCHAR) AS raw_value
FROM r WHERE camis IS NULL
UNION ALL
SELECT row_seq, 'inspection_date', 'missing_date', NULL FROM r WHERE inspection_date IS NULL
UNION ALL
SELECT row_seq, 'inspection_date', 'bad_date', inspection_date FROM r
WHERE inspection_date IS NOT NULL AND day IS NULL
UNION ALL
SELECT r.row_seq, 'score', 'bad_score', r.score FROM r JOIN clean c USING (row_seq)
WHERE r.score IS NOT NULL AND c.score IS NULL
UNION ALL
SELECT r.row_seq, 'grade', 'bad_grade', r.grade FROM r JOIN clean c USING (row_seq)
WHERE r.grade IS NOT NULL AND c.grade IS NULL"""
