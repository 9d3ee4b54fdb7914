"""Streaming versions of the ingest, roll-up and example jobs.

Rows (or page responses) arrive in micro-batches. Each job keeps its result in
a *change log*: a Parquet table partitioned by micro-batch id, to which every
batch writes only the rows it changed. The current result is the latest
version of each key. Writing a batch overwrites its own partition, so a batch
replayed after a failure replaces what its first attempt wrote; together with
the query checkpoint (offsets and aggregation state) a restart neither loses
nor doubles input. The final result does not depend on batch boundaries.

* Events: a streaming ``groupBy(entity, day)`` keeps each event's aggregation
  state — first non-null values by row order, running counts — so a row that
  arrives late still updates its event exactly.
* Examples: for the entities a batch touched, the examples are recomputed from
  their current events and replace that entity's previous examples.
* Snapshots: each batch adds its pages to a page log, re-classifies the runs
  of the snapshots it touched, and rewrites a snapshot only when its winning
  run changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators import history, rollup
from eventcast.session import run_dir
from eventcast.sources import pages as page_source
from eventcast.spec import DEFAULT_SPEC, EVENT_COLUMNS, EXAMPLE_COLUMNS, EventSpec

EVENT_KEY = ["camis", "inspection_date_t"]
BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of a change log (idempotent)."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: str, through: int | None = None) -> DataFrame:
    """A change log, up to and including batch ``through``; empty when none was written."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as err:
        # A log that no batch has written yet has no files.
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], f"{schema}, {BATCH} long")
        raise
    return log if through is None else log.where(F.col(BATCH) <= through)


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest version of each key in a change log (null keys included)."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def rows_of_latest_batch(log: DataFrame, markers: DataFrame, key: str) -> DataFrame:
    """Rows of ``log`` that belong to the newest marker batch of their key."""
    newest = markers.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    return log.join(newest, [key, BATCH], "left_semi")


# Events ----------------------------------------------------------------


EVENT_SCHEMA = (
    "camis string, inspection_date_t date, inspection_type string, grade_t string, "
    "score_t double, n_violations_t long, n_critical_violations_t long"
)


def streaming_events(raw_stream: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Streaming roll-up: the same aggregate as the batch job, kept as state."""
    return rollup.rollup_cleaned(rollup.clean_observations(raw_stream, spec))


def start_event_stream(
    raw_stream: DataFrame,
    out: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    spec: EventSpec = DEFAULT_SPEC,
    compact_every: int = 20,
):
    """Start the roll-up stream; each batch's changed events go to ``out/events``.

    Every ``compact_every`` batches the whole current event table is also
    written to ``out/events_compact``; readers start from the newest such
    snapshot and add only later changes, so the versions they scan stay
    bounded. ``on_batch`` runs after the events of a batch are written. The
    query runs until the input is exhausted (``availableNow``); call again with
    the same checkpoint to continue after new input or a stop.
    """
    spark = raw_stream.sparkSession

    def sink(updates: DataFrame, batch_id: int) -> None:
        # Written once; every later step reads the batch's file, so that the state is updated once.
        write_batch(updates.select(*EVENT_COLUMNS), f"{out}/events", batch_id)
        changed = read_log(spark, f"{out}/events", EVENT_SCHEMA, batch_id).where(F.col(BATCH) == batch_id).drop(BATCH)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            # Built from the previous snapshot, never from the one being written.
            snapshot = _events_as_of(spark, out, batch_id, _last_compaction(spark, out, batch_id - 1))
            write_batch(snapshot, f"{out}/events_compact", batch_id)
            write_batch(spark.range(1).select(F.lit(batch_id).alias("compacted")), f"{out}/compactions", batch_id)
        if on_batch is not None:
            on_batch(changed, batch_id)

    return (
        streaming_events(raw_stream, spec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def _last_compaction(spark: SparkSession, out: str, through: int | None) -> int | None:
    marks = read_log(spark, f"{out}/compactions", "compacted long", through)
    return marks.agg(F.max("compacted")).first()[0]


def _events_as_of(spark: SparkSession, out: str, through: int | None, base: int | None) -> DataFrame:
    """Snapshot ``base`` (if any) plus the changes after it, up to ``through``."""
    log = read_log(spark, f"{out}/events", EVENT_SCHEMA, through)
    if base is not None:
        snapshot = spark.read.parquet(f"{out}/events_compact").where(F.col(BATCH) == base)
        log = snapshot.unionByName(log.where(F.col(BATCH) > base))
    return latest_per_key(log, EVENT_KEY, EVENT_COLUMNS[2:])


def current_events(spark: SparkSession, out: str, through: int | None = None) -> DataFrame:
    """The event table as of batch ``through`` (default: the newest)."""
    return _events_as_of(spark, out, through, _last_compaction(spark, out, through))


# Examples ----------------------------------------------------------------


def example_updater(spark: SparkSession, out: str, spec: EventSpec = DEFAULT_SPEC):
    """Batch hook recomputing the examples of the entities a batch touched.

    A late row can change its own event, the history of later events, the
    label of the event before it and which events are labelled, but only
    within its own entity, so recomputing touched entities is exact.
    """

    def update(changed: DataFrame, batch_id: int) -> None:
        touched = changed.where(F.col("camis").isNotNull()).select("camis").distinct()
        events = current_events(spark, out, batch_id).join(touched, "camis", "left_semi")
        examples = history.supervised_examples(events, spec)
        write_batch(examples, f"{out}/examples", batch_id)
        write_batch(touched, f"{out}/touched", batch_id)

    return update


def current_examples(spark: SparkSession, out: str) -> DataFrame:
    """The example table: each entity's examples from the newest batch that touched it."""
    examples = spark.read.parquet(f"{out}/examples")
    touched = spark.read.parquet(f"{out}/touched")
    return rows_of_latest_batch(examples, touched, "camis").select(*EXAMPLE_COLUMNS)


# Snapshots ---------------------------------------------------------------


def snapshot_updater(spark: SparkSession, out: str, source_columns: DataFrame, spec: EventSpec = DEFAULT_SPEC):
    """Batch hook for page responses: log pages and their sizes, re-classify
    touched snapshots' runs from the sizes, and rewrite a snapshot only when its
    winning run changes."""

    def update(pages: DataFrame, batch_id: int) -> None:
        write_batch(pages, f"{out}/pages", batch_id)
        write_batch(page_source.page_stats(pages), f"{out}/page_stats", batch_id)
        touched = pages.select("snapshot_name").distinct()
        stats = spark.read.parquet(f"{out}/page_stats").where(F.col(BATCH) <= batch_id)
        seen = stats.join(touched, "snapshot_name", "left_semi")
        runs = page_source.fetch_run_status(seen.drop(BATCH), source_columns, spec)
        now = touched.join(
            runs.where("winner").select("snapshot_name", "fetch_id"), "snapshot_name", "left"
        )
        markers = read_log(spark, f"{out}/winners", "snapshot_name string, fetch_id string", batch_id - 1)
        before = latest_per_key(markers, ["snapshot_name"], ["fetch_id"]).withColumnRenamed("fetch_id", "before")
        changed = now.join(before, "snapshot_name", "left").where(
            ~F.col("fetch_id").eqNullSafe(F.col("before"))
        ).select("snapshot_name", "fetch_id").persist()
        winners = changed.where(F.col("fetch_id").isNotNull())
        # Bodies are read only from the batches that brought a new winner's pages.
        held = [r[0] for r in seen.join(winners, "fetch_id", "left_semi").select(BATCH).distinct().collect()]
        bodies = spark.read.parquet(f"{out}/pages").where(F.col(BATCH).isin(held)).drop(BATCH)
        rows = page_source.snapshot_rows(bodies, winners, spec)
        write_batch(rows, f"{out}/snapshots", batch_id)
        write_batch(changed, f"{out}/winners", batch_id)
        changed.unpersist()

    return update


def current_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """Rows of each snapshot's current winning run."""
    winners = spark.read.parquet(f"{out}/winners")
    rows = spark.read.parquet(f"{out}/snapshots")
    return rows_of_latest_batch(rows, winners, "snapshot_name").select(*page_source.SNAPSHOT_COLUMNS)


def start_page_stream(pages_stream: DataFrame, out: str, checkpoint: str, source_columns: DataFrame):
    """Start the page-ingest stream (until the input is exhausted)."""
    spark = pages_stream.sparkSession
    return (
        pages_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_updater(spark, out, source_columns))
        .trigger(availableNow=True)
        .start()
    )


# Queries over a folder of source tables ----------------------------------


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over one table's Parquet files in ``folder``, whether the table is one file or a folder of files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may lead to a single file too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_event_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "stream-events")
    start_event_stream(table_stream(spark, folder, "inspection_rows"), work, f"{work}/checkpoint").awaitTermination()
    return current_events(spark, work)


def stream_supervised_examples_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "stream-examples")
    q = start_event_stream(
        table_stream(spark, folder, "inspection_rows"), work, f"{work}/checkpoint", example_updater(spark, work)
    )
    q.awaitTermination()
    return current_examples(spark, work)


def stream_fetch_snapshot_query(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "stream-pages")
    cols = spark.read.parquet(f"{folder.rstrip('/')}/source_columns.parquet")
    start_page_stream(table_stream(spark, folder, "fetch_pages"), work, f"{work}/checkpoint", cols).awaitTermination()
    return current_snapshots(spark, work)
