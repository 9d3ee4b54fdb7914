"""Paged sources read to their end, or not at all.

A source answers a request for a page with one response or, after temporary
failures, several. Recorded responses and a live address go through the same
rules: a live read first stores every response as a table. Rules are checked on
narrow rows of page numbers and sizes; bodies are parsed only for the pages of
sources that passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast.sources.paged_http import RETRY_STATUSES, PagedJsonSource
from eventcast.sources.pages import record_columns, record_schema
from eventcast.sources.schema_check import require_columns, source_schema_check
from eventcast.sources.snapshot import write_table
from eventcast.spec import DEFAULT_SPEC, EventSpec

#: A request is sent once and, after temporary failures, up to five times more.
MAX_TRIES = 6


def _answers(responses: DataFrame) -> DataFrame:
    """The response that settles each page: the first that is no temporary failure, within the allowed tries."""
    tries = Window.partitionBy("source_name", "page_offset").orderBy("response_id")
    numbered = responses.select(
        "source_name", "page_offset", "response_id", "http_status", F.json_array_length("body").alias("n_records"),
        F.row_number().over(tries).alias("attempt"),
    )
    settled = numbered.where(~F.col("http_status").isin(*RETRY_STATUSES) & (F.col("attempt") <= MAX_TRIES))
    return settled.groupBy("source_name", "page_offset").agg(
        F.min_by(F.struct("response_id", "http_status", "n_records"), "response_id").alias("a")
    ).select("source_name", "page_offset", "a.*")


def source_reads(responses: DataFrame, source_columns: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per source: dataset, page size, last page, and why it can't be read (null if it can)."""
    sources = responses.groupBy("source_name").agg(
        F.min("dataset_id").alias("dataset_id"), F.max("dataset_id").alias("other_dataset"),
        F.min("page_limit").alias("page_limit"), F.max("page_limit").alias("other_limit"),
    )
    pages = _answers(responses).where((F.col("http_status") == 200) & F.col("n_records").isNotNull())
    sized = pages.join(sources.select("source_name", "page_limit"), "source_name").where(
        (F.col("page_offset") >= 0) & (F.try_mod("page_offset", "page_limit") == 0)
    )
    ends = sized.where("n_records < page_limit").groupBy("source_name").agg(F.min("page_offset").alias("last_offset"))
    read = (
        sized.join(ends, "source_name").where("page_offset <= last_offset AND n_records <= page_limit")
        .groupBy("source_name", "last_offset").agg(F.count("*").alias("n_pages"))
    )
    checked = source_schema_check(source_columns, spec).select("dataset_id", "missing_required")
    reason = (
        F.when((F.col("dataset_id") != F.col("other_dataset")) | (F.col("page_limit") != F.col("other_limit")), "its responses differ in dataset or page size")
        .when(F.col("page_limit") <= 0, "the page size is not positive")
        .when(F.col("missing_required").isNull(), "the dataset has no column metadata")
        .when(F.size("missing_required") > 0, F.concat(F.lit("missing required columns: "), F.array_join("missing_required", ", ")))
        .when(F.col("last_offset").isNull(), "no page ends the source")
        .when(F.col("n_pages") != F.try_divide("last_offset", "page_limit") + 1, "a page before the last is missing, failed or too long")
    )
    joined = sources.join(checked, "dataset_id", "left").join(read, "source_name", "left")
    return joined.select("source_name", "dataset_id", "page_limit", "last_offset", reason.alias("failure"))


def paged_rows(responses: DataFrame, source_columns: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """All records of every source that can be read to its first short page; other sources give no rows."""
    sound = source_reads(responses, source_columns, spec).where("failure IS NULL").select("source_name", "last_offset", "page_limit")
    chosen = _answers(responses).join(sound, "source_name").where("page_offset <= last_offset AND page_offset >= 0 AND page_offset % page_limit = 0")
    records = responses.join(chosen.select("response_id"), "response_id", "left_semi").select(
        "source_name", "page_offset", F.posexplode(F.from_json("body", record_schema(spec))).alias("pos", "rec")
    )
    return records.select("source_name", (F.col("page_offset") + F.col("pos")).cast("bigint").alias("row_seq"), *record_columns("rec", spec))


def fetch_live(
    spark: SparkSession, dataset_id: str, source_columns: DataFrame, out: str, spec: EventSpec = DEFAULT_SPEC, **options: str
) -> DataFrame:
    """Read a live source completely, or raise with the reason.

    Columns are checked before the first request, which asks only for wanted
    ones that the dataset has. ``options`` are those of the ``pagedjson``
    source; its responses are kept under ``out``.
    """
    check = source_schema_check(source_columns, spec).where(F.col("dataset_id") == dataset_id).first()
    columns = require_columns(check, dataset_id)
    spark.dataSource.register(PagedJsonSource)
    asked = {"columns": ",".join(columns), "dataset_id": dataset_id, **options}
    write_table(spark.read.format("pagedjson").options(**asked).load(), f"{out}/responses")
    responses = spark.read.parquet(f"{out}/responses")
    failure = source_reads(responses, source_columns, spec).first()["failure"]
    if failure:
        raise RuntimeError(f"dataset {dataset_id!r} was not read: {failure}")
    return paged_rows(responses, source_columns, spec)
