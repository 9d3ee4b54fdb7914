"""Roll-up, history and split on a small raw log built to catch order and null mistakes."""

from __future__ import annotations

import datetime as dt

import pytest

from eventcast.operators import history, rollup, split

D = dt.date

RAW = [
    (1, "e1", "2024-01-10", "Initial", None, "n/a", "V1", "Critical"),
    (2, "e1", "2024-01-10", "Follow-up", " a ", "10", "V2", "Not Critical"),
    (3, "e1", "2024-01-10", "Follow-up", "B", "99", "V2", " Critical"),
    (4, "e1", "2024-02-10", "Initial", "Z", "30", "V3", "CRITICAL"),
    (5, "e1", "2024-03-10", "Follow-up", "b", None, None, None),
    (6, "e1", "2024-04-10", "Initial", "C", "50", "V1", "critical"),
    (7, "e1", "2024-05-10", "Follow-up", "A", "4", None, "Critical"),
    (8, "e1", "2024-06-10", "Initial", "B", "20", "V4", None),
    (9, "e2", "2024-03-01", "Initial", "A", "5", "V1", "Not Critical"),
    (10, "e3", "2024-02-01", "Initial", "A", "7", "V1", "Not Critical"),
    (11, "e3", "bad", "Initial", "C", "40", "V2", "Critical"),
    (12, None, "2024-01-01", "Initial", "A", "1", "V1", None),
    (13, None, "2024-02-01", "Initial", "B", "2", "V1", None),
]
RAW_SCHEMA = (
    "row_seq bigint, camis string, inspection_date string, inspection_type string, grade string, "
    "score string, violation_code string, critical_flag string"
)

EVENTS = {
    ("e1", D(2024, 1, 10)): ("Initial", "A", 10.0, 3, 1),
    ("e1", D(2024, 2, 10)): ("Initial", None, 30.0, 1, 1),
    ("e1", D(2024, 3, 10)): ("Follow-up", "B", None, 0, 0),
    ("e1", D(2024, 4, 10)): ("Initial", "C", 50.0, 1, 1),
    ("e1", D(2024, 5, 10)): ("Follow-up", "A", 4.0, 0, 1),
    ("e1", D(2024, 6, 10)): ("Initial", "B", 20.0, 1, 0),
    ("e2", D(2024, 3, 1)): ("Initial", "A", 5.0, 1, 0),
    ("e3", D(2024, 2, 1)): ("Initial", "A", 7.0, 1, 0),
    ("e3", None): ("Initial", "C", 40.0, 1, 1),
    (None, D(2024, 1, 1)): ("Initial", "A", 1.0, 1, 0),
    (None, D(2024, 2, 1)): ("Initial", "B", 2.0, 1, 0),
}

# prev_grade, prev_score, prev_n, prev_crit, mean_score, mean_n, mean_crit, next_day, next_grade, y
EXAMPLES = {
    ("e1", D(2024, 2, 10)): ("A", 10.0, 3, 1, 10.0, 3.0, 1.0, D(2024, 3, 10), "B", 1),
    ("e1", D(2024, 3, 10)): (None, 30.0, 1, 1, 20.0, 2.0, 1.0, D(2024, 4, 10), "C", 1),
    ("e1", D(2024, 4, 10)): ("B", None, 0, 0, 20.0, 4 / 3, 2 / 3, D(2024, 5, 10), "A", 0),
    ("e1", D(2024, 5, 10)): ("C", 50.0, 1, 1, 40.0, 2 / 3, 2 / 3, D(2024, 6, 10), "B", 1),
    ("e3", D(2024, 2, 1)): (None, None, None, None, None, None, None, None, "C", 1),
}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA)


def _close(a, b):
    if isinstance(b, float) and a is not None:
        return abs(a - b) < 1e-9
    return a == b


def test_rollup_takes_first_non_null_values_separately(raw):
    rows = rollup.event_rollup(raw).collect()
    got = {
        (r.camis, r.inspection_date_t): (
            r.inspection_type,
            r.grade_t,
            r.score_t,
            r.n_violations_t,
            r.n_critical_violations_t,
        )
        for r in rows
    }
    assert got == EVENTS


def test_rollup_defaults_for_absent_columns(raw):
    sparse = raw.select("row_seq", "camis", "inspection_date", "inspection_type")
    rows = {(r.camis, r.inspection_date_t): r for r in rollup.event_rollup(sparse).collect()}
    first = rows[("e1", D(2024, 1, 10))]
    assert first.grade_t is None and first.score_t is None
    assert first.n_violations_t == 3 and first.n_critical_violations_t == 0
    no_type = rollup.event_rollup(raw.drop("inspection_type")).collect()
    assert all(r.inspection_type is None for r in no_type)


def test_examples_keep_history_of_dropped_events(raw):
    events = rollup.event_rollup(raw)
    rows = history.supervised_examples(events).collect()
    got = {}
    for r in rows:
        got[(r.camis, r.inspection_date_t)] = (
            r.prev_grade,
            r.prev_score,
            r.prev_n_violations,
            r.prev_n_critical_violations,
            r.score_t_mean_prev3,
            r.n_violations_t_mean_prev3,
            r.n_critical_violations_t_mean_prev3,
            r.inspection_date_t1,
            r.grade_t1,
            r.y_t1,
        )
    assert set(got) == set(EXAMPLES)
    for key, expected in EXAMPLES.items():
        assert all(_close(a, b) for a, b in zip(got[key], expected)), (key, got[key], expected)


def test_null_entities_get_null_history(raw):
    events = rollup.event_rollup(raw)
    prev = {(r.camis, r.inspection_date_t): r for r in history.previous_event(events).collect()}
    assert prev[(None, D(2024, 2, 1))].prev_grade is None
    assert len(prev) == len(EVENTS)
    nxt = {(r.camis, r.inspection_date_t): r for r in history.next_event(events).collect()}
    assert nxt[("e3", D(2024, 2, 1))].inspection_date_t1 is None
    assert nxt[("e3", D(2024, 2, 1))].grade_t1 == "C"


def test_history_never_looks_ahead(raw, spark):
    """Changing events after an event leaves its non-label columns unchanged."""
    events = rollup.event_rollup(raw)
    later = spark.createDataFrame(
        [(99, "e1", "2024-06-10", "Initial", "C", "77", "V9", "Critical")], RAW_SCHEMA
    )
    changed = rollup.event_rollup(raw.unionByName(later))
    cols = history.EXAMPLE_COLUMNS[:-3]
    before = {tuple(r) for r in history.supervised_examples(events).select(*cols).collect()}
    after = {tuple(r) for r in history.supervised_examples(changed).select(*cols).collect()}
    assert before == after


def test_quantile_split_interpolates_label_dates(raw):
    examples = history.supervised_examples(rollup.event_rollup(raw))
    summary = split.split_summary(examples, 0.2).first()
    # Label days 2024-03-10, 04-10, 05-10, 06-10: the 80% point lies 2/5 of
    # the 31 days from 05-10 (day 19853) to 06-10, i.e. 2024-05-22 09:36.
    assert summary.cutoff_date == D(2024, 5, 22)
    assert abs(summary.cutoff_day - (19853 + 0.4 * 31)) < 1e-9
    assert (summary.n_train, summary.n_test, summary.n_neither) == (3, 1, 1)
    by_date = split.split_at_date(examples, "2024-05-10").groupBy("side").count().collect()
    assert {r.side: r["count"] for r in by_date} == {"train": 2, "test": 2}


def test_results_do_not_depend_on_partitioning(raw):
    a = {tuple(r) for r in history.supervised_examples(rollup.event_rollup(raw)).collect()}
    shuffled = raw.repartition(7, "row_seq")
    b = {tuple(r) for r in history.supervised_examples(rollup.event_rollup(shuffled)).collect()}
    assert a == b


def test_typed_key_and_score_columns(spark):
    """Two visits of one business with a numeric key and numeric scores."""
    raw = spark.createDataFrame(
        [
            (31, 907, "2022-11-30", "Reopening", "C", 41, "V7", "cold food held warm", "Critical"),
            (32, 907, "2022-11-30", "Reopening", None, None, "V9", "no lamp cover", "Not Critical"),
            (48, 907, "2023-06-09", "Routine", "A", 2, None, None, "Not Applicable"),
        ],
        "row_seq bigint, camis bigint, inspection_date string, inspection_type string, grade string, "
        "score bigint, violation_code string, violation_description string, critical_flag string",
    )
    rows = history.supervised_examples(rollup.event_rollup(raw)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.camis, r.inspection_date_t, r.grade_t, r.score_t) == (907, D(2022, 11, 30), "C", 41.0)
    assert (r.n_violations_t, r.n_critical_violations_t) == (2, 1)
    assert r.prev_grade is None and r.score_t_mean_prev3 is None
    assert (r.inspection_date_t1, r.grade_t1, r.y_t1) == (D(2023, 6, 9), "A", 0)
