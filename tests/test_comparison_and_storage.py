"""F1 gains against a plain bootstrap of the same draws, and what stored tables give back."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast.operators import bootstrap
from eventcast.session import run_dir
from eventcast.sources import snapshot
from eventcast.streaming import jobs as stream


def f1(label, said):
    return 2 * np.sum(label & said) / max(1, np.sum(label) + np.sum(said))


def test_gains_equal_a_plain_bootstrap_of_whole_businesses(spark):
    rng = np.random.default_rng(4)
    rows = [(f"k{k}", int(y), float(np.clip(0.3 * y + rng.random() * 0.7, 0, 1)), 0.0) for k in range(60) for y in rng.random(rng.integers(1, 6)) < 0.3]
    scores = spark.createDataFrame(rows, "camis string, y_t1 int, model double, never double").repartition(3)
    got = bootstrap.f1_gains(scores, "model", ["never"], 0.5, resamples=400).first()
    hashes = {r.camis: r.h for r in scores.select("camis", F.xxhash64("camis").alias("h")).collect()}
    names = sorted(hashes)
    times = bootstrap.draws(np.array([hashes[n] for n in names]), 400, 42)
    label, said = np.array([r[1] == 1 for r in rows]), np.array([r[2] >= 0.5 for r in rows])
    at = np.array([names.index(r[0]) for r in rows])
    gains = [f1(np.repeat(label, times[at, k]), np.repeat(said, times[at, k])) for k in range(400)]
    assert (got.baseline, got.n_businesses, got.better) == ("never", 60, True)
    assert (got.gain, got.low, got.high) == pytest.approx((f1(label, said), *np.quantile(gains, [0.025, 0.975])))
    assert abs(times.mean() - 1) < 0.02 and abs(times.var() - 1) < 0.05


def test_snapshot_names_come_back_as_they_were_written(spark):
    path = f"{run_dir(spark, 'names-test')}/snapshots"
    rows = spark.createDataFrame([("007", 1), ("010", 2), ("2024-01-05", 3)], "snapshot_name string, row_seq bigint")
    snapshot.write_snapshots(rows, path)
    assert sorted(map(tuple, snapshot.read_snapshots(spark, path, rows.columns).collect())) == [("007", 1), ("010", 2), ("2024-01-05", 3)]


def test_fingerprint_depends_on_content_alone(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 0.5), (2, None, 0.5)], "a int, b string, c double")

    def mark(table):
        return snapshot.content_fingerprint(table).first()

    path = f"{run_dir(spark, 'content-test')}/rows"
    df.repartition(3).select("c", "a", "b").write.parquet(path)
    assert mark(df) == mark(spark.read.parquet(path)) and mark(df).rows == 3
    others = [df.distinct(), df.union(df.limit(1)), df.withColumn("b", F.coalesce("b", F.lit(""))), df.where("false"), df.withColumnRenamed("b", "d")]
    assert len({mark(t).fingerprint for t in [df, *others]}) == 6


@pytest.mark.parametrize("parts", [None, 3])
def test_a_table_streams_from_one_file_or_a_folder_of_files(spark, small_dir, parts):
    folder = small_dir
    table = spark.read.parquet(f"{small_dir}/inspection_rows.parquet")
    if parts:
        folder = run_dir(spark, "folder-test")
        table.repartition(parts).write.parquet(f"{folder}/inspection_rows.parquet")
    got = stream.stream_event_rollup_query(spark, folder)
    assert got.agg(F.sum("n_violations_t")).first()[0] == table.where("violation_code IS NOT NULL").count()
