"""Writing snapshots and examples, their manifests, and table fingerprints.

Every write overwrites its target. Snapshots are written partitioned by name
with dynamic partition overwrite, so a rerun replaces exactly the snapshots it
writes — including any partial output of a run that stopped — and leaves the
others alone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventcast.sources.schema_check import source_schema_check
from eventcast.spec import DEFAULT_SPEC, EventSpec


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_snapshots(rows: DataFrame, path: str) -> None:
    """Overwrite each snapshot present in ``rows``, one folder per snapshot name.

    Rows are written by the tasks that parsed them, without a shuffle: a
    snapshot that holds most of the rows still spreads over many writers.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_name")
        .parquet(path)
    )


def empty_snapshots(runs: DataFrame, columns: list[str]) -> DataFrame:
    """One row without a ``row_seq`` per winning run without records.

    Writing it replaces the rows of an earlier run; :func:`read_snapshots`
    leaves it out.
    """
    empty = runs.where("winner AND n_records = 0")
    return empty.select(*[F.col(c) if c in ("snapshot_name", "fetch_id", "dataset_id") else F.lit(None).alias(c) for c in columns])


def read_snapshots(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of all written snapshots. Names stay text, also where they look like numbers or dates."""
    found = spark.read.parquet(path).schema
    form = StructType([StructField(f.name, StringType() if f.name == "snapshot_name" else f.dataType) for f in found])
    return spark.read.schema(form).parquet(path).where("row_seq IS NOT NULL").select(*columns)


def content_fingerprint(df: DataFrame) -> DataFrame:
    """One row: number of rows, and a fingerprint of what they hold.

    Two hashes of each row are added up over all tasks, so neither the order
    of rows and columns nor the layout of files matters, while a changed
    value or a repeated row does. A null differs from every value.
    """
    columns = [part for c in sorted(df.columns) for part in (F.lit(c), F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    text = F.concat_ws(":", F.count("*").cast("string"), *(F.coalesce(s, F.lit(0)).cast("string") for s in sums))
    return df.agg(F.count("*").alias("rows"), F.sha2(text, 256).alias("fingerprint"))


def snapshot_manifest(
    snapshot_rows: DataFrame,
    runs: DataFrame,
    source_columns: DataFrame,
    spec: EventSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One row per written snapshot: dataset, winning run, look-back bound,
    row count, wanted columns the dataset has, and the write time (UTC).

    Rows are counted from ``snapshot_rows`` — pass the written table to count
    what is on disk.
    """
    counts = snapshot_rows.groupBy("snapshot_name").agg(F.count(F.lit(1)).alias("rows"))
    winners = runs.where("winner").select("snapshot_name", "fetch_id", "dataset_id", "since_date")
    cols = source_schema_check(source_columns, spec).select(
        "dataset_id", F.col("selected_columns").alias("columns")
    )
    return (
        winners.join(counts, "snapshot_name", "left")
        .join(F.broadcast(cols), "dataset_id", "left")
        .select(
            "snapshot_name",
            "dataset_id",
            "fetch_id",
            F.to_date("since_date").alias("since_date"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            "columns",
            F.current_timestamp().alias("written_at"),
        )
    )


def write_manifests(manifest: DataFrame, path: str) -> None:
    """Write each snapshot's manifest as JSON in its own folder."""
    manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "snapshot_name"
    ).json(path)


def table_fingerprint(spark: SparkSession, path: str) -> DataFrame:
    """Path, existence, total size and latest modification time of a stored table.

    The table's files are listed with the ``binaryFile`` source, which reads
    file metadata on executors; only ``length`` and ``modificationTime`` are
    selected, so file contents are never read.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(path)
            .select("length", "modificationTime")
        )
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame(
            [(path, False, None, None)], "path string, exists boolean, size_bytes long, mtime_utc timestamp"
        )
    return files.agg(
        F.lit(path).alias("path"),
        F.lit(True).alias("exists"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("size_bytes"),
        F.max("modificationTime").alias("mtime_utc"),
    )
