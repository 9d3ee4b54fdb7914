"""Is one model really better than another? Intervals of F1 differences from resampling whole entities.

Examples of one entity are alike, so a resample draws entities, not examples. Each
entity is counted once per resample as often as a Poisson draw says, which is what
drawing with replacement comes to for many entities. All draws come from a hash of
the entity, so one pass over a row per entity gives every resample's counts, and
only these, a row per resample, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.functions.cleaning import decide_fail
from eventcast.operators.forest import mixed, poisson_steps

#: Entities whose draws are held at a time.
BLOCK_ROWS = 512


def entity_counts(scores: DataFrame, predictors: Sequence[str], threshold: float, entity: str = "camis") -> DataFrame:
    """Per entity, each predictor's hits, and its decisions to fail and true failures together, under the predictor's number."""
    fails = F.col("y_t1") == 1
    aggs: list[Column] = []
    for k, p in enumerate(predictors):
        said = decide_fail(F.col(p), threshold)
        aggs += [F.count_if(said & fails).alias(f"hit{k}"), (F.count_if(said) + F.count_if(fails)).alias(f"all{k}")]
    return scores.groupBy(entity).agg(*aggs)


def draws(entities: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """(entities, resamples): how often each resample holds an entity, given by its hash."""
    uniform = (mixed(seed, entities[:, None], np.arange(resamples)) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(poisson_steps(1.0), uniform, side="right")


def f1_gains(
    scores: DataFrame, model: str, baselines: Sequence[str], threshold: float = 0.5, resamples: int = 10_000, seed: int = 42, entity: str = "camis"
) -> DataFrame:
    """One row per baseline: the model's F1 gain over it, and the middle 95 % of the gains over all resamples.

    ``scores`` holds the label ``y_t1`` and a column of fail probabilities for
    each predictor. F1 is 0 where nothing fails and nothing is said to. An
    entity without a key counts as one entity.
    """
    predictors = [model, *baselines]
    counts = entity_counts(scores, predictors, threshold, entity).select(F.xxhash64(entity).alias("entity"), *(f"{c}{k}" for k in range(len(predictors)) for c in ("hit", "all")))
    counts = counts.persist()
    names = counts.columns[1:]

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((resamples, len(names)), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = np.column_stack([part.column(c).to_numpy() for c in names]).astype(float)
                total += np.rint(draws(part.column("entity").to_numpy(), resamples, seed).T.astype(float) @ values).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(resamples)), *map(pa.array, total.T)], ["resample", *names])

    def f1(k: int) -> Column:
        return F.coalesce(F.try_divide(2.0 * F.col(f"hit{k}"), F.col(f"all{k}")), F.lit(0.0))

    sums = [F.sum(c).alias(c) for c in names]
    gains = [(f1(0) - f1(k)).alias(f"gain{k}") for k in range(1, len(predictors))]
    drawn = counts.mapInArrow(resample, ", ".join(f"{c} bigint" for c in ("resample", *names))).groupBy("resample").agg(*sums).select(*gains)
    spread = drawn.agg(*(F.percentile(f"gain{k}", F.array(F.lit(0.025), F.lit(0.975))).alias(f"spread{k}") for k in range(1, len(predictors))))
    whole = counts.agg(F.count("*").alias("n"), *sums).select("n", *gains)
    rows = F.array(*(
        F.struct(F.lit(b).alias("baseline"), F.col("n").alias("n_businesses"), F.col(f"gain{k}").alias("gain"),
                 F.col(f"spread{k}")[0].alias("low"), F.col(f"spread{k}")[1].alias("high"), (F.col(f"spread{k}")[0] > 0).alias("better"))
        for k, b in enumerate(baselines, 1)
    ))
    found = whole.crossJoin(spread).select(F.explode(rows).alias("r")).select("r.*")
    result = scores.sparkSession.createDataFrame(found.collect(), found.schema)  # a row per baseline
    counts.unpersist()
    return result
