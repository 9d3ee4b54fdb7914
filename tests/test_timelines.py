"""Examples kept from timelines in state equal the batch table after any cut and restart."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast.operators import history, rollup
from eventcast.plans import queries as q
from eventcast.session import run_dir
from eventcast.streaming import jobs, timelines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("places,changed,touched,needed", [
    ([1, 2, 3, 4, 5, 6, 7, 8], [3], {1, 2, 3, 4, 5}, {0, 1, 2, 3, 4, 5, 6}),
    ([1, 2, 3], [1], {0, 1, 2}, {0, 1, 2}),
    ([5], [5], {0}, {0}),
    ([1, 2], [], set(), set()),
])
def test_what_a_change_touches(places, changed, touched, needed):
    assert timelines.touched_places(places, changed, 3) == (touched, needed)


def test_the_newest_version_of_each_event_counts():
    places, versions, arrivals = np.array([7, 3, 7, 5, 1]), np.array([0, 0, 2, 0, 0]), np.array([10, 10, 20, 10, 10])
    assert timelines.events_around(places, versions, arrivals, 1) == ([3, 2], [1, 3, 2])
    # An older version that arrives late changes nothing.
    assert timelines.events_around(places, np.array([3, 0, 2, 0, 0]), arrivals, 1) == ([], [])


def test_many_businesses_need_no_call_each(spark):
    """The state is kept by Spark's own aggregation; Python only sees whole batches of timelines."""
    rows = "camis string, place int, version long, inspection_type string, grade_t string, score_t double, n_violations_t long, n_critical_violations_t long"
    plan = timelines.changed_timelines(spark.createDataFrame([], rows), 3)._jdf.queryExecution().toString()
    assert "collect_list" in plan and "ArrowEvalPython" in plan and "TransformWithState" not in plan


def test_late_rows_and_restarts_end_in_the_batch_table(spark, odd_dir):
    raw = q.raw_rows(spark, odd_dir)
    work = run_dir(spark, "timelines-test")
    # Dealt by hash, so that rows of one event and of its neighbours come in different batches.
    dealt = raw.withColumn("deal", F.pmod(F.xxhash64("row_seq"), F.lit(4)))
    for part in range(4):
        dealt.where(F.col("deal") == part).drop("deal").coalesce(1).write.parquet(f"{work}/source/part-{part}")
        if part in (1, 3):
            source = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            jobs.start_event_stream(source.parquet(f"{work}/source"), work, f"{work}/events-checkpoint").awaitTermination()
            timelines.start_timeline_stream(spark, f"{work}/events", work, f"{work}/checkpoint", files_per_batch=5).awaitTermination()
            seen = spark.read.option("recursiveFileLookup", "true").schema(raw.schema).parquet(f"{work}/source")
            expected = history.supervised_examples(rollup.event_rollup(seen))
            assert _rows(timelines.current_examples(spark, work)) == _rows(expected)


def test_a_batch_reads_and_writes_only_what_it_touches(spark):
    work = run_dir(spark, "timelines-test")
    days = spark.range(400).select(
        F.concat(F.lit("b"), (F.col("id") % 4).cast("string")).alias("camis"), F.date_add(F.lit("2020-01-01"), (F.col("id") / 4).cast("int")).alias("inspection_date_t"),
        F.lit("visit").alias("inspection_type"), F.lit("A").alias("grade_t"), F.col("id").cast("double").alias("score_t"),
        F.lit(1).cast("long").alias("n_violations_t"), F.lit(0).cast("long").alias("n_critical_violations_t"),
    )
    follow = lambda: timelines.start_timeline_stream(spark, f"{work}/events", work, f"{work}/checkpoint")
    jobs.write_batch(days, f"{work}/events", 0)
    follow().awaitTermination()
    late = days.where("camis = 'b1' AND inspection_date_t = '2020-02-10'").withColumn("grade_t", F.lit("C"))
    jobs.write_batch(late, f"{work}/events", 1)
    stream = follow()
    stream.awaitTermination()
    assert sum(p["numInputRows"] for p in stream.recentProgress) == 1
    newest = spark.read.parquet(f"{work}/example_changes").where("batch_id = 1")
    assert newest.count() == 5 and newest.where("y_t1 = 1").count() == 1
