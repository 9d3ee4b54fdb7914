"""Streaming jobs end equal to their batch versions, whatever the batch cuts,
and resume from their checkpoint without losing or doubling input."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventcast.operators import history, rollup
from eventcast.plans import queries as q
from eventcast.session import run_dir
from eventcast.streaming import jobs as stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split_into_files(df, folder, order, parts):
    """Write ``df`` as ``parts`` files cut along ``order``, for a file stream."""
    bounded = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        bounded.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return q.raw_rows(spark, odd_dir)


def test_event_stream_equals_batch_across_restart(spark, raw):
    work = run_dir(spark, "stream-test")
    src = f"{work}/source"
    # Rows arrive in row_seq order, cut into four batches; the last two
    # arrive after a stop.
    _split_into_files(raw, f"{work}/all", "row_seq", 4)
    for i in (1, 2):
        spark.read.parquet(f"{work}/all/part-{i:03d}").write.parquet(f"{src}/part-{i:03d}")
    # Compacting every second batch exercises reads that start at a compaction.
    stream.start_event_stream(_stream(spark, src, raw.schema), work, f"{work}/ck", compact_every=2).awaitTermination()
    for i in (3, 4):
        spark.read.parquet(f"{work}/all/part-{i:03d}").write.parquet(f"{src}/part-{i:03d}")
    stream.start_event_stream(_stream(spark, src, raw.schema), work, f"{work}/ck", compact_every=2).awaitTermination()
    assert _rows(stream.current_events(spark, work)) == _rows(rollup.event_rollup(raw))


def test_example_stream_equals_batch(spark, raw):
    work = run_dir(spark, "stream-examples-test")
    # Cut by a hash of the key, so late rows of an event land in later batches.
    _split_into_files(raw.withColumn("_h", F.xxhash64("row_seq")), f"{work}/source", "_h", 3)
    src = spark.readStream.schema(raw.schema.add("_h", "long")).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(f"{work}/source").drop("_h")
    stream.start_event_stream(
        src, work, f"{work}/ck", stream.example_updater(spark, work), compact_every=2
    ).awaitTermination()
    expected = history.supervised_examples(rollup.event_rollup(raw))
    assert _rows(stream.current_examples(spark, work)) == _rows(expected)
