"""Class-balanced classifiers over the encoded examples, as Spark ML pipelines.

The fitted preprocessing (stages with frozen constants) and the classifier form one ``PipelineModel``, so a stored model scores raw example
columns exactly as it did when fitted. Logistic regression is solved exactly
by distributed Newton steps and scores through a generated SQL expression; the
forest's exact trees are rows of a node table (see :mod:`eventcast.operators.forest`).
The split cutoff is stored beside the stages, so an evaluation can recompute
the same test side and never score rows the model was trained on.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.feature import SQLTransformer

from eventcast.operators.features import FittedPreprocessing, fit_preprocessing
from eventcast.operators.forest import ForestModel, fit_trees
from eventcast.operators.logistic import Layout, fit_newton, score_sql

KEY = ["camis", "inspection_date_t"]
WEIGHT = "class_weight"
LABEL = "label"
SCORE = "model_p_fail"
FOREST = "rf"


def label_counts(train: DataFrame) -> dict[int, int]:
    """Training examples per label; rejects data holding a single class."""
    counts = {int(r["y_t1"]): int(r["n"]) for r in train.groupBy("y_t1").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len([k for k, v in counts.items() if v > 0]) < 2:
        raise ValueError(f"training data holds a single class: {counts}")
    return counts


def with_class_weight(train: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add the balanced weight n / (2 · n_label) and a double label."""
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    expr = None
    for y, ny in counts.items():
        w = F.lit(n / (2.0 * ny))
        expr = F.when(F.col("y_t1") == y, w) if expr is None else expr.when(F.col("y_t1") == y, w)
    weight = expr if expr is not None else weight
    return train.withColumn(WEIGHT, weight).withColumn(LABEL, F.col("y_t1").cast("double"))


@dataclass
class TrainedModel:
    """A fitted pipeline with what is needed to reproduce and describe it."""

    model: PipelineModel | ForestModel
    preprocessing: FittedPreprocessing
    cutoff_day: float | None
    model_key: str
    test_fraction: float | None = None
    coefficients: list[float] | None = None
    intercept: float | None = None

    def save(self, path: str) -> None:
        """Store stages, fitted constants and the split cutoff under ``path``."""
        spark = SparkSession.getActiveSession()
        if isinstance(self.model, ForestModel):
            self.model.save(path)
        else:
            self.model.write().overwrite().save(f"{path}/pipeline")
        meta = {
            "model_key": self.model_key,
            "cutoff_day": self.cutoff_day,
            "test_fraction": self.test_fraction,
            "coefficients": self.coefficients,
            "intercept": self.intercept,
            "preprocessing": self.preprocessing.to_json(),
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TrainedModel:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        pre = FittedPreprocessing(**json.loads(meta["preprocessing"]))
        if meta["model_key"] == FOREST:
            model = ForestModel.load(spark, path, pre.number_columns(), pre.slot_columns(), SCORE)
        else:
            model = PipelineModel.read().session(spark).load(f"{path}/pipeline")
        return TrainedModel(
            model,
            pre,
            meta["cutoff_day"],
            meta["model_key"],
            meta.get("test_fraction"),
            meta.get("coefficients"),
            meta.get("intercept"),
        )


def fit_logistic(train: DataFrame, c: float = 1.0, cutoff_day: float | None = None) -> TrainedModel:
    """Class-balanced L2 logistic regression with an unpenalised intercept.

    Minimises ½‖β‖² + C · Σ wᵢ · lossᵢ by exact Newton steps (see
    :mod:`eventcast.operators.logistic`).
    """
    counts = label_counts(train)
    pre = fit_preprocessing(train)
    rows = pre.transform(with_class_weight(train, counts))
    columns = pre.number_columns(), pre.slot_columns()
    beta, b, _ = fit_newton(rows, *columns, LABEL, WEIGHT, c=c)
    scorer = SQLTransformer(statement=score_sql(*columns, beta, b, SCORE))
    return TrainedModel(
        PipelineModel(stages=[*pre.stages(), scorer]), pre, cutoff_day, "logreg", coefficients=[float(x) for x in beta], intercept=b
    )


def fit_forest(
    train: DataFrame,
    num_trees: int = 400,
    max_depth: int | None = None,
    seed: int = 42,
    cutoff_day: float | None = None,
    sample_rows: int = 20_000,
) -> TrainedModel:
    """Class-balanced random forest of exact Gini trees on bootstrap samples, of
    any depth unless ``max_depth`` bounds it.

    Each tree draws its own sample from the whole training side, ``sample_rows``
    at most on average, and balances the classes within it. That bounds a tree
    and the model, whatever the size of the table.
    """
    label_counts(train)
    pre = fit_preprocessing(train)
    columns = pre.number_columns(), pre.slot_columns()
    nodes = fit_trees(pre.transform(train), *columns, "y_t1", KEY, num_trees, seed, sample_rows, max_depth)
    layout = Layout(tuple(columns[0]), tuple(columns[1].items()))
    return TrainedModel(ForestModel(PipelineModel(stages=pre.stages()), layout, nodes, SCORE), pre, cutoff_day, FOREST)


def add_score(model: PipelineModel | ForestModel, examples: DataFrame, name: str = "p_fail") -> DataFrame:
    """``examples`` with the model's fail probability in column ``name``.

    Intermediate columns of the pipeline are dropped again, so several models
    can score the same rows one after another in a single pass, without a join.
    """
    return model.transform(examples).select(*(F.col(f"`{c}`") for c in examples.columns if c != name), F.col(SCORE).alias(name))


def score(model: PipelineModel | ForestModel, examples: DataFrame) -> DataFrame:
    """Fail probability of each example from raw example columns."""
    return add_score(model, examples).select(*KEY, "y_t1", "p_fail")


def logistic_coefficients(trained: TrainedModel) -> DataFrame:
    """One row per feature slot, then 'intercept'."""
    rows = [*zip(trained.preprocessing.slot_names(), trained.coefficients), ("intercept", trained.intercept)]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "slot string, coefficient double")
