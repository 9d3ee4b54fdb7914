"""Supervised examples kept current from state, one timeline per entity.

A second stream follows the change log of events that the roll-up stream writes.
Its state holds every entity's timeline, so a micro-batch reads only the events that
changed and neither the event table nor earlier examples. For a changed event, the
state gives out what its change touches: the event before it (whose label it is),
itself, and the later events whose history it belongs to, with the neighbours that
their history and label need. The history operators then run over these few events.

A hot business costs little here: the roll-up has merged its rows into one event per
visit day before they reach its timeline.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators import history
from eventcast.session import run_dir
from eventcast.spec import DEFAULT_SPEC, EVENT_COLUMNS, EXAMPLE_COLUMNS, EventSpec
from eventcast.streaming.jobs import BATCH, EVENT_KEY, EVENT_SCHEMA, latest_per_key, start_event_stream, table_stream, write_batch

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Place of the undated event, after all days.
UNDATED = (1 << 31) - 1


def touched_places(places: list[int], changed: Iterable[int], length: int) -> tuple[set[int], set[int]]:
    """Indexes into the sorted ``places`` whose example may differ, and those needed to work them out.

    A changed event is the label of the one before it and part of the history of the
    ``length`` events after it. Each of these needs as many events before it and one after.
    """
    last = len(places) - 1
    touched: set[int] = set()
    for place in changed:
        at = bisect_left(places, place)
        touched.update(range(max(0, at - 1), min(last, at + length) + 1))
    needed = {j for i in touched for j in range(max(0, i - length), min(last, i + 1) + 1)}
    return touched, needed


def events_around(places: np.ndarray, versions: np.ndarray, arrivals: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Indexes of the events whose example the last arrivals may change, and of those needed to work them out.

    An event is listed once for each of its versions, in any order; the newest counts.
    """
    newest: dict[int, tuple[int, int, int]] = {}
    for i, (place, *age) in enumerate(zip(places.tolist(), versions.tolist(), arrivals.tolist())):
        newest[place] = max(newest.get(place, (-1, -1, -1)), (*age, i))
    now = arrivals.max()
    order = sorted(newest)
    touched, needed = touched_places(order, [place for place, (_, arrived, _) in newest.items() if arrived == now], length)
    return tuple([newest[order[i]][2] for i in sorted(chosen)] for chosen in (touched, needed))


def changed_timelines(changes: DataFrame, length: int) -> DataFrame:
    """The events around each change, marked where their example may differ, from a stream of (camis, place, version, values).

    The state is a plain list of each entity's changes, so Spark keeps it without
    calling Python for every entity. It grows by one entry a change: at most by one
    for each raw row.
    """

    @F.pandas_udf("touched array<int>, needed array<int>")
    def around(places: pd.Series, versions: pd.Series, arrivals: pd.Series) -> pd.DataFrame:
        found = [events_around(*lists, length) for lists in zip(places, versions, arrivals)]
        return pd.DataFrame(found, columns=["touched", "needed"])

    # Spark gives all rows of a micro-batch the same time, also when it repeats the batch.
    arrived = F.unix_micros(F.current_timestamp()).alias("arrived")
    event = F.struct("place", "version", "arrived", *EVENT_COLUMNS[2:])
    timelines = changes.select("*", arrived).groupBy("camis").agg(F.collect_list(event).alias("events"))
    found = timelines.select("camis", "events", around("events.place", "events.version", "events.arrived").alias("around"))
    chosen = F.transform("around.needed", lambda i: F.struct(F.col("events")[i].alias("event"), F.array_contains("around.touched", i).alias("touched")))
    return found.select("camis", F.inline(chosen)).select("camis", "event.place", "touched", *(f"event.{c}" for c in EVENT_COLUMNS[2:]))


def start_timeline_stream(
    spark: SparkSession, events_log: str, out: str, checkpoint: str, spec: EventSpec = DEFAULT_SPEC, files_per_batch: int | None = None
):
    """Follow the events' change log and write changed examples to ``out/example_changes`` until no more input is there.

    ``events_log`` is the folder that the roll-up stream writes its events to. Call
    again with the same checkpoint to continue. Timelines are kept in the RocksDB
    state store, which only this stream is set to.
    """
    # A batch that the roll-up wrote again after a failure replaces files already listed here, and brings the same events.
    reader = spark.readStream.schema(f"{EVENT_SCHEMA}, {BATCH} long").option("ignoreMissingFiles", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = F.coalesce(F.unix_date("inspection_date_t"), F.lit(UNDATED))
    changes = reader.parquet(events_log).where("camis IS NOT NULL").select(
        "camis", place.alias("place"), F.col(BATCH).alias("version"), *EVENT_COLUMNS[2:]
    )
    around = changed_timelines(changes, spec.history_length)

    def sink(found: DataFrame, batch_id: int) -> None:
        day = F.when(F.col("place") != UNDATED, F.date_from_unix_date("place")).alias("inspection_date_t")
        # Written once, so that the state is read and updated once.
        write_batch(found.select("camis", day, *EVENT_COLUMNS[2:], "touched"), f"{out}/around_changes", batch_id)
        events = spark.read.parquet(f"{out}/around_changes").where(F.col(BATCH) == batch_id)
        examples = history.supervised_examples(events, spec).withColumn("labelled", F.lit(True))
        # An event that has lost its label, as an ungraded one came between, is written without one.
        joined = events.where("touched").select(*(F.col(c).alias(f"key_{c}") for c in EVENT_KEY)).join(
            examples, [F.col(f"key_{c}").eqNullSafe(F.col(c)) for c in EVENT_KEY], "left"
        )
        keys = [F.col(f"key_{c}").alias(c) for c in EVENT_KEY]
        write_batch(joined.select(*keys, *EXAMPLE_COLUMNS[2:], "labelled"), f"{out}/example_changes", batch_id)

    writer = around.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    before = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        # The started stream has its own copy of the settings.
        spark.conf.set(STATE_STORE_KEY, before) if before else spark.conf.unset(STATE_STORE_KEY)


def current_examples(spark: SparkSession, out: str) -> DataFrame:
    """The example table: the newest version of each example that still has a label."""
    log = spark.read.parquet(f"{out}/example_changes")
    return latest_per_key(log, EVENT_KEY, [*EXAMPLE_COLUMNS[2:], "labelled"]).where("labelled").select(*EXAMPLE_COLUMNS)


def stream_timeline_examples_query(spark: SparkSession, folder: str) -> DataFrame:
    """The supervised examples of a folder's raw rows, by the roll-up stream and the timelines that follow it."""
    work = run_dir(spark, "stream-timelines")
    start_event_stream(table_stream(spark, folder, "inspection_rows"), work, f"{work}/events-checkpoint").awaitTermination()
    start_timeline_stream(spark, f"{work}/events", work, f"{work}/checkpoint").awaitTermination()
    return current_examples(spark, work)
