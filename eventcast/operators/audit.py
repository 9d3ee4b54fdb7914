"""Leakage audit: were an example's features known before its label?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.functions.cleaning import strict_day
from eventcast.operators import history, rollup
from eventcast.spec import DEFAULT_SPEC, EventSpec


def leakage_audit(raw: DataFrame, spec: EventSpec = DEFAULT_SPEC, loaded_at: str = "record_date") -> DataFrame:
    """Per example: its source rows, and how many of them were loaded on or after the label's day (UTC).

    Sources are the raw rows of the example's event and of the events before it
    that its history covers. Rows are counted by event and load day first, so
    that the window over an entity's events never holds raw rows.
    """
    day = F.to_date(F.to_utc_timestamp(loaded_at, F.current_timezone()))
    rows = raw.where(F.col(spec.entity).isNotNull()).select(
        F.col(spec.entity).alias("camis"), strict_day(F.col(spec.date), raw.schema[spec.date].dataType).alias("inspection_date_t"),
        F.col(loaded_at).alias("loaded_at"), day.alias("day"),
    )
    by_day = rows.groupBy("camis", "inspection_date_t", "day").agg(F.count("*").alias("n"), F.max("loaded_at").alias("loaded_at"))
    events = by_day.groupBy("camis", "inspection_date_t").agg(
        F.sum("n").alias("n"), F.max("loaded_at").alias("loaded_at"), F.collect_list(F.struct("day", "n")).alias("days")
    )
    covered = history.timeline_window().rowsBetween(-spec.history_length, 0)
    sources = events.select(
        "camis", "inspection_date_t",
        F.sum("n").over(covered).alias("n_source_rows"),
        F.max("loaded_at").over(covered).alias("last_loaded_at"),
        F.flatten(F.collect_list("days").over(covered)).alias("days"),
    )
    examples = history.supervised_examples(rollup.event_rollup(raw, spec), spec).select("camis", "inspection_date_t", "inspection_date_t1")
    late = F.aggregate(
        "days", F.lit(0).cast("bigint"), lambda n, d: n + F.when(d.day >= F.col("inspection_date_t1"), d.n).otherwise(0)
    )
    return examples.join(sources, ["camis", "inspection_date_t"]).withColumn("n_late_rows", late).select(
        "camis", "inspection_date_t", "inspection_date_t1", "n_source_rows", "n_late_rows", "last_loaded_at",
        (F.col("n_late_rows") > 0).alias("leaks"),
    )
