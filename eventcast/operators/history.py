"""History features and next-event labels over each entity's event timeline.

All window columns share one specification — partition by entity, order by
visit day with the undated event last — so Spark evaluates them with one sort
and one ``Window`` node. Because the roll-up leaves at most one event per
entity and day, a window partition is bounded by the number of distinct visit
days, however many raw rows a busy entity has. Offsets count events, not days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventcast.functions.cleaning import fail_label
from eventcast.operators.rollup import CLEAN_ROWS_CTE, EVENTS_CTE
from eventcast.spec import DEFAULT_SPEC, EVENT_COLUMNS, EXAMPLE_COLUMNS, EventSpec


def timeline_window() -> WindowSpec:
    """Events of one entity in time order, the undated event last."""
    return Window.partitionBy("camis").orderBy(F.col("inspection_date_t").asc_nulls_last())


def _previous_columns(w: WindowSpec) -> list[Column]:
    return [
        F.lag("grade_t").over(w).alias("prev_grade"),
        F.lag("score_t").over(w).alias("prev_score"),
        F.lag("n_violations_t").over(w).alias("prev_n_violations"),
        F.lag("n_critical_violations_t").over(w).alias("prev_n_critical_violations"),
    ]


def _trailing_columns(w: WindowSpec, length: int) -> list[Column]:
    frame = w.rowsBetween(-length, -1)
    return [
        F.avg("score_t").over(frame).alias("score_t_mean_prev3"),
        F.avg("n_violations_t").over(frame).alias("n_violations_t_mean_prev3"),
        F.avg("n_critical_violations_t").over(frame).alias("n_critical_violations_t_mean_prev3"),
    ]


def _next_columns(w: WindowSpec) -> list[Column]:
    return [
        F.lead("inspection_date_t").over(w).alias("inspection_date_t1"),
        F.lead("grade_t").over(w).alias("grade_t1"),
    ]


def _history_of(events: DataFrame, cols: list[Column]) -> DataFrame:
    """History columns for every event, null entities included.

    Events with a null entity never form a sequence and get null history. They
    are kept out of the window, so they never gather in one partition, and
    added back with typed nulls.
    """
    with_hist = events.where(F.col("camis").isNotNull()).select("camis", "inspection_date_t", *cols)
    nulls = events.where(F.col("camis").isNull()).select(
        "camis",
        "inspection_date_t",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in with_hist.schema.fields[2:]],
    )
    return with_hist.unionByName(nulls)


def entity_timeline(events: DataFrame) -> DataFrame:
    """1-based place of each event in its entity's timeline, and the entity's
    event count; events with a null entity are left out."""
    w = timeline_window()
    # The whole-partition frame of the same ordered window keeps both columns
    # in one Window node over one sort.
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return events.where(F.col("camis").isNotNull()).select(
        "camis",
        "inspection_date_t",
        F.row_number().over(w).alias("event_index"),
        F.count(F.lit(1)).over(everything).alias("n_events"),
    )


def previous_event(events: DataFrame) -> DataFrame:
    """Grade, score and counts of the entity's event just before, as they are."""
    return _history_of(events, _previous_columns(timeline_window()))


def trailing_means(events: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Means over up to ``history_length`` preceding events, never the current one.

    A null takes one of the places but is not averaged; no value gives null.
    """
    return _history_of(events, _trailing_columns(timeline_window(), spec.history_length))


def next_event(events: DataFrame) -> DataFrame:
    """Visit day and grade of the entity's event just after, not skipping
    ungraded or undated events."""
    return _history_of(events, _next_columns(timeline_window()))


def add_history(
    events: DataFrame,
    spec: EventSpec = DEFAULT_SPEC,
    with_last_known_grade: bool = False,
) -> DataFrame:
    """Every event of a non-null entity with its history and next-event columns.

    ``with_last_known_grade`` adds ``last_known_grade``: the latest non-null
    grade among the entity's events up to and including this one, with no
    look-back limit. It is computed in the same window pass.
    """
    w = timeline_window()
    cols = _previous_columns(w) + _trailing_columns(w, spec.history_length) + _next_columns(w)
    if with_last_known_grade:
        cols.append(
            F.last("grade_t", ignorenulls=True)
            .over(w.rowsBetween(Window.unboundedPreceding, 0))
            .alias("last_known_grade")
        )
    return events.where(F.col("camis").isNotNull()).select(*EVENT_COLUMNS, *cols)


def label_examples(history: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep events whose next grade is known and add the 0/1 fail label.

    Filtering after the windows means dropped events still feed the history
    of later ones.
    """
    kept = history.where(F.col("grade_t1").isNotNull())
    extra = [c for c in kept.columns if c not in EXAMPLE_COLUMNS]
    return kept.select(
        *EXAMPLE_COLUMNS[:-1], fail_label(F.col("grade_t1"), spec.fail_grades).alias("y_t1"), *extra
    )


def supervised_examples(
    events: DataFrame, spec: EventSpec = DEFAULT_SPEC, with_last_known_grade: bool = False
) -> DataFrame:
    """Labelled examples: event columns, seven history columns, then the next
    event's day and grade and the fail label (17 columns)."""
    return label_examples(add_history(events, spec, with_last_known_grade), spec)


# Reference SQL (DuckDB dialect); builds on the roll-up's CTEs.
_TIMELINE = "PARTITION BY camis ORDER BY inspection_date_t ASC NULLS LAST"

HISTORY_CTE = f"""hist AS (
  SELECT *,
         lag(grade_t) OVER ({_TIMELINE}) AS prev_grade,
         lag(score_t) OVER ({_TIMELINE}) AS prev_score,
         lag(n_violations_t) OVER ({_TIMELINE}) AS prev_n_violations,
         lag(n_critical_violations_t) OVER ({_TIMELINE}) AS prev_n_critical_violations,
         avg(score_t) OVER ({_TIMELINE} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS score_t_mean_prev3,
         avg(n_violations_t) OVER ({_TIMELINE} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n_violations_t_mean_prev3,
         avg(n_critical_violations_t) OVER ({_TIMELINE} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
             AS n_critical_violations_t_mean_prev3,
         lead(inspection_date_t) OVER ({_TIMELINE}) AS inspection_date_t1,
         lead(grade_t) OVER ({_TIMELINE}) AS grade_t1,
         last_value(grade_t IGNORE NULLS) OVER ({_TIMELINE} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS last_known_grade
  FROM events WHERE camis IS NOT NULL
)"""

EXAMPLES_CTE = """examples AS (
  SELECT camis, inspection_date_t, inspection_type, grade_t, score_t, n_violations_t, n_critical_violations_t,
         prev_grade, prev_score, prev_n_violations, prev_n_critical_violations,
         score_t_mean_prev3, n_violations_t_mean_prev3, n_critical_violations_t_mean_prev3,
         inspection_date_t1, grade_t1, CAST(grade_t1 IN ('B', 'C') AS INTEGER) AS y_t1, last_known_grade
  FROM hist WHERE grade_t1 IS NOT NULL
)"""


def sql_with(*ctes: str) -> str:
    """WITH clause defining clean rows, events and then ``ctes``."""
    return "WITH " + ",\n".join([CLEAN_ROWS_CTE, EVENTS_CTE, *ctes]) + "\n"


EXAMPLE_COLUMN_LIST = ", ".join(EXAMPLE_COLUMNS)

SUPERVISED_EXAMPLES_SQL = sql_with(HISTORY_CTE, EXAMPLES_CTE) + f"SELECT {EXAMPLE_COLUMN_LIST} FROM examples"

ENTITY_TIMELINE_SQL = sql_with() + f"""SELECT camis, inspection_date_t,
       CAST(row_number() OVER ({_TIMELINE}) AS INTEGER) AS event_index,
       count(*) OVER (PARTITION BY camis) AS n_events
FROM events WHERE camis IS NOT NULL"""

_NULL_ENTITY_ROWS = "FROM events WHERE camis IS NULL"

PREVIOUS_EVENT_SQL = sql_with(HISTORY_CTE) + f"""SELECT camis, inspection_date_t, prev_grade, prev_score,
       prev_n_violations, prev_n_critical_violations FROM hist
UNION ALL
SELECT camis, inspection_date_t, NULL, NULL, NULL, NULL {_NULL_ENTITY_ROWS}"""

TRAILING_MEANS_SQL = sql_with(HISTORY_CTE) + f"""SELECT camis, inspection_date_t, score_t_mean_prev3,
       n_violations_t_mean_prev3, n_critical_violations_t_mean_prev3 FROM hist
UNION ALL
SELECT camis, inspection_date_t, NULL, NULL, NULL {_NULL_ENTITY_ROWS}"""

NEXT_EVENT_SQL = sql_with(HISTORY_CTE) + f"""SELECT camis, inspection_date_t, inspection_date_t1, grade_t1 FROM hist
UNION ALL
SELECT camis, inspection_date_t, NULL, NULL {_NULL_ENTITY_ROWS}"""
