"""Exact quantiles equal those of NumPy, whatever the values' spread and repeats."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("quantile", [0.0, 0.5, 0.8, 0.99999, 1.0])
def test_equal_to_numpy(spark, quantile):
    n = 200_000
    rows = spark.range(n).select(
        F.rand(3).alias("different"), F.exp(F.randn(4) * 100).alias("wide"), (F.col("id") % 2).alias("halves"), F.lit(7).alias("one"),
        F.when(F.col("id") % 3 == 0, F.rand(5)).otherwise(0.25).alias("hot"), F.when(F.col("id") < 3, F.col("id")).alias("few"),
        F.when(F.col("id") % 5 == 0, F.lit(float("nan"))).otherwise(-F.col("id")).alias("gaps"), F.lit(None).cast("int").alias("none"),
    ).checkpoint()
    found, plain = exact_quantiles(rows, rows.columns, quantile), rows.toPandas()
    assert found.pop("none") == (0, None)
    for name, (count, value) in found.items():
        values = plain[name].astype(float).dropna().to_numpy()
        assert count == len(values) and value == pytest.approx(np.quantile(values, quantile), rel=1e-12), name


def test_an_empty_table(spark):
    assert exact_quantiles(spark.range(0), ["id"]) == {"id": (0, None)}
