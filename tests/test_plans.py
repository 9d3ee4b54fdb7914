"""Physical plans keep the shape the design relies on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventcast.plans import queries as q


@pytest.fixture(autouse=True)
def empty_cache(spark):
    """Plans are read without tables cached by earlier tests."""
    spark.catalog.clearCache()


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_examples_use_one_window_and_two_shuffles(spark, small_dir):
    plan = _plan(q.supervised_examples_query(spark, small_dir))
    assert plan.count("Window [") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    # The roll-up shuffles on (entity, day), the window on the entity alone.
    assert "hashpartitioning(camis#" in plan and "inspection_date#" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(q.split_summary_query(spark, small_dir))
    assert "dba" not in plan and "boro" not in plan and "record_date" not in plan
    assert "PushedFilters: [IsNotNull(camis)]" in plan


def test_timeline_uses_one_window(spark, small_dir):
    assert _plan(q.entity_timeline_query(spark, small_dir)).count("Window [") == 1


def test_window_never_runs_unpartitioned_over_rows(spark, small_dir):
    for query in (q.previous_event_query, q.trailing_means_query, q.entity_timeline_query):
        plan = _plan(query(spark, small_dir))
        assert "Exchange SinglePartition" not in plan


def test_metrics_make_one_pass_without_key_shuffle(spark, small_dir):
    plan = _plan(q.baseline_comparison_query(spark, small_dir))
    # Conditional counters in one global aggregate: no shuffle on a predictor key.
    assert "hashpartitioning(predictor" not in plan
    assert "Expand" not in plan


def test_split_summary_reads_the_raw_table_once(spark, small_dir):
    summary = q.split_summary_query(spark, small_dir)
    summary.collect()
    ran = _plan(summary).split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 1 and "ReusedExchange" in ran
