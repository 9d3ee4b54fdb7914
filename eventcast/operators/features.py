"""Model inputs: the feature allowlist, statistics fitted on the training side,
and the numeric vector every example is encoded as.

Numbers are filled with their exact training median and divided by the
population standard deviation of the filled column (no centring). Categories
are filled with their most frequent training value and one-hot encoded over
the sorted distinct training values; an unseen value encodes as all zeros.

Statistics come from DataFrame aggregates — one pass for all medians, one for
all deviations, one (feature, value) count for all categories — and only the
fitted constants reach the driver. They are frozen into persistable stages, so
the preprocessing is saved and loaded with the classifier as one
``PipelineModel`` and never runs as Python.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcast.operators.baselines import split_with
from eventcast.spec import CATEGORICAL_FEATURES, FEATURE_COLUMNS, NUMERIC_FEATURES

KEY = ["camis", "inspection_date_t"]
NUMBER_PREFIX, VALUE_PREFIX, FOUND_PREFIX, SLOT_PREFIX = "number_", "value_", "found_", "slot_"


def check_feature_list(columns: Sequence[str], entity: str = "camis") -> list[str]:
    """Reject a feature list naming the entity key, a date, the label or any
    next-event (``_t1``) column; those would leak identity or the future."""
    bad = [
        c
        for c in columns
        if c == entity or "date" in c or c.endswith("_t1") or c == "y_t1"
    ]
    if bad:
        raise ValueError(f"feature list names forbidden columns: {bad}")
    return list(columns)


def feature_projection(examples: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Identifying key, the allowed features (numbers as doubles) and the label."""
    cols = check_feature_list(features)
    out = [F.col(c).cast("double").alias(c) if c in NUMERIC_FEATURES else F.col(c) for c in cols]
    return examples.select(*KEY, *out, "y_t1")


def _stack(values: list[tuple[str, Column]], names: tuple[str, str]) -> Column:
    """Array of (name, value) structs, for turning one wide row into rows."""
    return F.array(*[F.struct(F.lit(n).alias(names[0]), v.alias(names[1])) for n, v in values])


def median_fill(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, approx: bool = False) -> DataFrame:
    """Fill value of each numeric feature: its training median, exact or approximate.

    Exact medians use ``percentile``, whose state is one counter per distinct
    value — small for scores, counts and their short means. ``approx=True``
    uses ``percentile_approx`` (rank error ≤ 1/10000) for measures with too many
    distinct values. A feature with no training value gets a null median and
    is dropped from the model (``kept`` false).
    """
    aggs: list[Column] = []
    for c in numeric:
        x = F.col(c).cast("double")
        med = F.percentile_approx(x, F.lit(0.5), F.lit(10000)) if approx else F.percentile(x, F.lit(0.5))
        aggs += [F.count(x).alias(f"n_{c}"), med.cast("double").alias(f"m_{c}")]
    wide = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n_{c}").alias("n_values"),
                F.when(F.col(f"n_{c}") > 0, F.col(f"m_{c}")).alias("median"),
            )
            for c in numeric
        ]
    )
    return (
        wide.select(F.explode(rows).alias("r"))
        .select("r.*")
        .withColumn("kept", F.col("n_values") > 0)
    )


def population_scale(train: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Scale of each kept numeric feature: population deviation of the
    median-filled training column, or 1.0 for a constant column."""
    kept = [c for c, m in medians.items() if m is not None]
    if not kept:
        return train.sparkSession.createDataFrame([], "feature string, std_pop double, scale double")
    aggs = [
        F.stddev_pop(F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c])))).alias(c) for c in kept
    ]
    wide = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("std_pop")) for c in kept])
    return (
        wide.select(F.explode(rows).alias("r"))
        .select("r.*")
        .withColumn("scale", F.when(F.col("std_pop") == 0.0, F.lit(1.0)).otherwise(F.col("std_pop")))
    )


def category_counts(train: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, value, n) over the training side, nulls included as a value.

    One aggregate covers all categorical features; the result has one row per
    distinct value, which is what a one-hot encoder must know anyway.
    """
    pairs = train.select(
        F.explode(_stack([(c, F.col(c).cast("string")) for c in categorical], ("feature", "value"))).alias("p")
    ).select("p.*")
    return pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def mode_fill(train: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Most frequent non-null training value of each categorical feature.

    Exact text counts; among equal counts the smallest value in code-point
    order wins. A feature with no value gets a null mode and ``n_mode`` 0.
    """
    counts = category_counts(train, categorical).where(F.col("value").isNotNull())
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value").asc())
    top = counts.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == 1)
    names = train.sparkSession.createDataFrame([(c,) for c in categorical], "feature string")
    return names.join(F.broadcast(top), "feature", "left").select(
        "feature", F.col("value").alias("mode"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_mode")
    )


def one_hot_slots(
    counts: DataFrame, modes: dict[str, str | None] | None = None, null_category: bool = False
) -> DataFrame:
    """(feature, slot, category) from the training value counts.

    By default nulls are filled with the feature's mode first. With
    ``null_category`` nulls stay apart and take one extra slot after the sorted
    values, when the training side has any.
    """
    if null_category:
        vals = counts.select("feature", "value")
    else:
        modes = modes or {}
        mode_col = F.create_map(*[x for k, v in modes.items() for x in (F.lit(k), F.lit(v))]) if modes else None
        filled = F.coalesce(F.col("value"), mode_col[F.col("feature")]) if mode_col is not None else F.col("value")
        vals = counts.select("feature", filled.alias("value")).where(F.col("value").isNotNull())
    w = Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_last())
    return (
        vals.distinct()
        .withColumn("slot", (F.row_number().over(w) - 1).cast("int"))
        .select("feature", "slot", F.col("value").alias("category"))
    )


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: a training example weighs n_train / (2 · n_label)."""
    per = train.groupBy("y_t1").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("n_train"))
    return (
        per.crossJoin(F.broadcast(total))
        .withColumn("weight", F.col("n_train") / (2.0 * F.col("n")))
        .drop("n_train")
    )


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    """A Spark SQL double literal holding ``value`` exactly."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


@dataclass
class FittedPreprocessing:
    """Constants of a fitted preprocessing, and the expressions applying them."""

    medians: dict[str, float | None]
    scales: dict[str, float]
    modes: dict[str, str | None]
    categories: dict[str, list[str | None]]
    null_category: bool = False
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_FEATURES))

    @property
    def kept_numeric(self) -> list[str]:
        return [c for c in self.numeric if self.medians.get(c) is not None]

    def slot_names(self) -> list[str]:
        """Numeric feature names, then 'feature=value' for each one-hot slot."""
        names = list(self.kept_numeric)
        for c in self.categorical:
            names += [f"{c}=<null>" if v is None else f"{c}={v}" for v in self.categories[c]]
        return names

    @property
    def used_categories(self) -> list[str]:
        return [c for c in self.categorical if self.categories[c]]

    def number_columns(self) -> list[str]:
        return [f"{NUMBER_PREFIX}{c}" for c in self.kept_numeric]

    def slot_columns(self) -> dict[str, int]:
        """The column with each category's slot number, and its number of slots; an unseen value has that number."""
        return {f"{SLOT_PREFIX}{c}": len(self.categories[c]) for c in self.used_categories}

    def stages(self) -> list[Transformer]:
        """Persistable stages that add the scaled numbers and each category's slot.

        Slots are looked up by hash, however many there are. Category values
        carry a mark in front, so that a missing one can have a slot of its own.
        """
        added = []
        for c, name in zip(self.kept_numeric, self.number_columns()):
            filled = f"coalesce(CAST(`{c}` AS DOUBLE), {sql_double(self.medians[c])})"
            added.append(f"{filled} / {sql_double(self.scales[c])} AS `{name}`")
        for c in self.used_categories:
            fill = None if self.null_category else self.modes.get(c)
            value = f"CAST(`{c}` AS STRING)" if fill is None else f"coalesce(CAST(`{c}` AS STRING), {sql_string(fill)})"
            added.append(f"coalesce(concat('=', {value}), '') AS `{VALUE_PREFIX}{c}`")
        fill = SQLTransformer(statement=", ".join(["SELECT *", *added]) + " FROM __THIS__")
        if not self.used_categories:
            return [fill]
        labels = [["" if v is None else f"={v}" for v in self.categories[c]] for c in self.used_categories]
        found = [f"{FOUND_PREFIX}{c}" for c in self.used_categories]
        lookup = StringIndexerModel.from_arrays_of_labels(
            labels, [f"{VALUE_PREFIX}{c}" for c in self.used_categories], found, handleInvalid="keep"
        )
        # The sum leaves the labels, which later stages would take for slots, out of the column's metadata.
        slots = ", ".join(f"`{f}` + 0.0D AS `{slot}`" for f, slot in zip(found, self.slot_columns()))
        return [fill, lookup, SQLTransformer(statement=f"SELECT *, {slots} FROM __THIS__")]

    def transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages():
            df = stage.transform(df)
        return df

    def encode(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` with ``features`` as a dense array of doubles."""
        parts = [F.array(*(F.col(f"`{c}`") for c in self.number_columns())).cast("array<double>")]
        for column, n in self.slot_columns().items():
            slot, zero = F.col(f"`{column}`").cast("int"), F.lit(0.0)
            one = F.when(slot < n, F.array(F.lit(1.0))).otherwise(F.array().cast("array<double>"))
            parts.append(F.concat(F.array_repeat(zero, slot), one, F.array_repeat(zero, n - 1 - slot)))
        return self.transform(df).select(*(F.col(f"`{c}`") for c in df.columns if c != "features"), F.concat(*parts).alias("features"))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


def fit_preprocessing(train: DataFrame, null_category: bool = False) -> FittedPreprocessing:
    """Fit medians, scales, modes and one-hot slots on the training side.

    Three aggregate jobs; each brings back only a handful of constants (one
    per numeric feature, one per distinct category value).
    """
    med_rows = median_fill(train).collect()
    medians = {r["feature"]: r["median"] for r in med_rows}
    scales = {r["feature"]: r["scale"] for r in population_scale(train, medians).collect()}
    counts = category_counts(train).collect()
    modes: dict[str, str | None] = {}
    categories: dict[str, list[str | None]] = {}
    for c in CATEGORICAL_FEATURES:
        rows = [(r["value"], r["n"]) for r in counts if r["feature"] == c]
        non_null = [(v, n) for v, n in rows if v is not None]
        mode = min(non_null, key=lambda vn: (-vn[1], vn[0].encode("utf-8")))[0] if non_null else None
        modes[c] = mode
        if null_category:
            vals = sorted({v for v, _ in non_null}, key=lambda v: v.encode("utf-8"))
            cats: list[str | None] = list(vals) + ([None] if any(v is None for v, _ in rows) else [])
        else:
            filled = {mode if v is None else v for v, _ in rows}
            cats = sorted((v for v in filled if v is not None), key=lambda v: v.encode("utf-8"))
        categories[c] = cats
    return FittedPreprocessing(medians, scales, modes, categories, null_category)


# Reference SQL (DuckDB dialect) for the feature queries; builds on the split CTEs.
def _train_with(*ctes: str) -> str:
    return split_with("train AS (SELECT * FROM split WHERE side = 'train')", *ctes)


def _each(features: Sequence[str], template: str) -> str:
    return "\nUNION ALL\n".join(template.format(f=f) for f in features)


FEATURE_PROJECTION_SQL = _train_with() + "SELECT camis, inspection_date_t, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_FEATURES
) + ", inspection_type, grade_t, prev_grade, y_t1 FROM examples"

MEDIAN_FILL_SQL = _train_with() + _each(
    NUMERIC_FEATURES,
    "SELECT '{f}' AS feature, count({f}) AS n_values, CAST(median(CAST({f} AS DOUBLE)) AS DOUBLE) AS median, "
    "count({f}) > 0 AS kept FROM train",
)

POPULATION_SCALE_SQL = _train_with(
    "med AS (" + _each(NUMERIC_FEATURES, "SELECT '{f}' AS feature, median(CAST({f} AS DOUBLE)) AS m FROM train") + ")"
) + "SELECT feature, std_pop, CASE WHEN std_pop = 0 THEN 1.0 ELSE std_pop END AS scale FROM (\n" + _each(
    NUMERIC_FEATURES,
    "SELECT '{f}' AS feature, stddev_pop(coalesce(CAST({f} AS DOUBLE), "
    "(SELECT m FROM med WHERE feature = '{f}'))) AS std_pop FROM train "
    "WHERE (SELECT m FROM med WHERE feature = '{f}') IS NOT NULL",
) + "\n) s WHERE std_pop IS NOT NULL"

_CATEGORY_COUNTS = "counts AS (" + _each(
    CATEGORICAL_FEATURES, "SELECT '{f}' AS feature, {f} AS value, count(*) AS n FROM train GROUP BY {f}"
) + ")"

_MODES = """modes AS (
  SELECT f.feature, m.value AS mode, coalesce(m.n, 0) AS n_mode
  FROM (VALUES ('inspection_type'), ('grade_t'), ('prev_grade')) f(feature)
  LEFT JOIN (
    SELECT feature, value, n,
           row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) AS rk
    FROM counts WHERE value IS NOT NULL
  ) m ON m.feature = f.feature AND m.rk = 1
)"""

MODE_FILL_SQL = _train_with(_CATEGORY_COUNTS, _MODES) + "SELECT feature, mode, CAST(n_mode AS BIGINT) AS n_mode FROM modes"

ONE_HOT_ENCODING_SQL = _train_with(_CATEGORY_COUNTS, _MODES) + """SELECT feature,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS slot, category
FROM (SELECT DISTINCT c.feature, coalesce(c.value, m.mode) AS category
      FROM counts c JOIN modes m USING (feature)) v
WHERE category IS NOT NULL"""

ONE_HOT_NULL_CATEGORY_SQL = _train_with(_CATEGORY_COUNTS) + """SELECT feature,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS slot,
       value AS category
FROM (SELECT DISTINCT feature, value FROM counts) v"""

CLASS_WEIGHTS_SQL = _train_with() + """SELECT y_t1, count(*) AS n,
       CAST((SELECT count(*) FROM train) AS DOUBLE) / (2.0 * count(*)) AS weight
FROM train GROUP BY y_t1"""
