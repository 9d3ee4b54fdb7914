"""Random forest of exact, unpruned Gini trees, each grown in one task and kept as rows of a node table.

Every tree has a bootstrap sample of its own, drawn from the whole table by a hash of
the row, and weighs the classes so that they count alike in that sample. A task
grows a few trees; the table's rows travel to the tasks whose samples hold them,
``sample_rows`` a tree on average, so no task's memory grows with the table.

A tree grows level by level: one sort per input finds the best split of all nodes of
a level. Splits are exact, between two neighbouring values of the node, and there is no
bound on depth unless one is asked for. Each node tries √p of the inputs that are not
constant in it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventcast.operators.logistic import Layout
from eventcast.session import run_dir

#: ``slot`` is the input that a node splits on, null in a leaf. Values up to ``threshold`` go to the node ``child``,
#: higher ones to the node after it.
NODES = "tree int, node int, depth int, slot int, threshold double, child int, p_fail double, n_rows long, gain double"
TREES_PER_TASK = 10
SCORED_ROWS = 2048


def mixed(*parts) -> np.ndarray:
    """A hash of whole numbers, for draws that don't depend on the order of rows or tasks."""
    h = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for part in parts:
            h = (h ^ np.asarray(part).astype(np.int64).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            h = h ^ (h >> np.uint64(32))
    return h


def poisson_steps(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, … draws, as far as a double can tell them from 1."""
    counts = np.arange(1, int(mean + 12 * mean**0.5 + 30))
    return np.cumsum(np.exp(-mean + np.append(0.0, np.cumsum(np.log(mean / counts)))))


def purity(ok: np.ndarray, fail: np.ndarray, weights: tuple[float, float]) -> np.ndarray:
    """Σ wₖ² / Σ wₖ of one side of a split: the higher over both sides, the lower their Gini impurity."""
    a, b = ok * weights[0], fail * weights[1]
    return (a * a + b * b) / (a + b)


@dataclass
class Sample:
    """Rows that a tree grows from: numbers, slot numbers of the categories, and how often each row of either class counts."""

    x: np.ndarray
    codes: list[np.ndarray]
    ok: np.ndarray
    fail: np.ndarray

    def take(self, rows: np.ndarray) -> Sample:
        return Sample(self.x[rows], [c[rows] for c in self.codes], self.ok[rows], self.fail[rows])


class Grower:
    """Grows trees over inputs laid out as ``layout`` says."""

    def __init__(self, layout: Layout, seed: int, max_depth: int | None = None):
        self.layout, self.seed, self.max_depth = layout, seed, max_depth
        self.tries = max(1, int((layout.size - 1) ** 0.5))
        self.starts = np.cumsum([len(layout.numbers), *(n for _, n in layout.slots)])[:-1]

    def _number_inputs(self, rows: Sample, node: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
        """(node, slot) of the numbers that aren't constant in a node."""
        order = np.argsort(node, kind="stable")
        first = np.searchsorted(node[order], np.arange(m))
        x = rows.x[order]
        return np.nonzero(np.minimum.reduceat(x, first, axis=0) < np.maximum.reduceat(x, first, axis=0))

    def _category_inputs(self, rows: Sample, node: np.ndarray, m: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(node, slot, ok, fail) of the categories that occur in a node beside others, with their rows."""
        for start, code, (_, n) in zip(self.starts, rows.codes, self.layout.slots):
            different, at = np.unique(node * (n + 1) + code, return_inverse=True)
            of, slot = different // (n + 1), different % (n + 1)
            use = (np.bincount(of, minlength=m)[of] > 1) & (slot < n)
            ok, fail = (np.bincount(at, c, len(different))[use] for c in (rows.ok, rows.fail))
            yield of[use], start + slot[use], ok, fail

    def _number_splits(self, rows: Sample, node: np.ndarray, slot: int, tried: np.ndarray, ok: np.ndarray, fail: np.ndarray, weights):
        """(node, slot, threshold, purity) between all neighbouring values of one number, in the nodes that try it."""
        at = np.flatnonzero(tried[node])
        at = at[np.lexsort((rows.x[at, slot], node[at]))]
        of, x = node[at], rows.x[at, slot]
        first = np.searchsorted(of, of)
        left = []
        for c in (rows.ok, rows.fail):
            total = np.append(0, np.cumsum(c[at]))
            left.append(total[1:] - total[first])
        ends = np.flatnonzero((of[1:] == of[:-1]) & (x[1:] > x[:-1]))
        of, low, high = of[ends], x[ends], x[ends + 1]
        with np.errstate(invalid="ignore"):
            middle = low + (high - low) / 2
        threshold = np.where((middle >= low) & (middle < high), middle, low)
        a, b = left[0][ends], left[1][ends]
        return of, np.full(len(of), slot), threshold, purity(a, b, weights) + purity(ok[of] - a, fail[of] - b, weights)

    def _best_splits(self, rows: Sample, node: np.ndarray, ids: np.ndarray, tree: int, ok: np.ndarray, fail: np.ndarray, weights):
        """(node, slot, threshold, purity) of the best split of each node; the lowest slot and threshold win ties."""
        categories = [np.concatenate(c) for c in zip(*self._category_inputs(rows, node, len(ids)))] or [np.zeros(0, np.int64)] * 4
        numbers = self._number_inputs(rows, node, len(ids))
        of, slot = np.append(numbers[0], categories[0]), np.append(numbers[1], categories[1])
        order = np.lexsort((mixed(self.seed, tree, ids[of], slot), of))
        chosen = np.zeros(len(of), bool)
        chosen[order] = np.arange(len(of)) - np.searchsorted(of[order], of[order]) < self.tries
        in_number, in_category = np.split(chosen, [len(numbers[0])])
        c_of, c_slot, c_ok, c_fail = (c[in_category] for c in categories)
        found = [(c_of, c_slot, np.full(len(c_of), 0.5), purity(ok[c_of] - c_ok, fail[c_of] - c_fail, weights) + purity(c_ok, c_fail, weights))]
        for k in range(len(self.layout.numbers)):
            tried = np.zeros(len(ids), bool)
            tried[numbers[0][in_number & (numbers[1] == k)]] = True
            if tried.any():
                found.append(self._number_splits(rows, node, k, tried, ok, fail, weights))
        of, slot, threshold, score = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((threshold, slot, -score, of))
        best = order[np.append(True, of[order][1:] != of[order][:-1])[: len(order)]]
        return of[best], slot[best].astype(np.int64), threshold[best], score[best]

    def _goes_right(self, rows: Sample, slot: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        k = len(self.layout.numbers)
        right = rows.x[np.arange(len(slot)), np.minimum(slot, k - 1)] > threshold if k else np.zeros(len(slot), bool)
        for start, code, (_, n) in zip(self.starts, rows.codes, self.layout.slots):
            right = np.where((slot >= start) & (slot < start + n), code == slot - start, right)
        return right

    def grow(self, rows: Sample, tree: int) -> pd.DataFrame:
        """The tree's nodes, level by level; ``rows`` must not be empty."""
        total = rows.ok.sum(), rows.fail.sum()
        weights = tuple(sum(total) / (2 * max(1, n)) for n in total)
        node, ids, depth, levels, after = np.zeros(len(rows.ok), np.int64), np.zeros(1, np.int64), 0, [], 1
        while len(ids):
            ok, fail = (np.bincount(node, c, len(ids)) for c in (rows.ok, rows.fail))
            level = pd.DataFrame({
                "tree": tree, "node": ids, "depth": depth, "slot": -1, "threshold": np.nan, "child": -1,
                "p_fail": fail * weights[1] / (ok * weights[0] + fail * weights[1]), "n_rows": (ok + fail).astype(np.int64), "gain": np.nan,
            })
            levels.append(level)
            open_ = (ok > 0) & (fail > 0) & (self.max_depth is None or depth < self.max_depth)
            inside = open_[node]
            rows, node = rows.take(inside), (np.cumsum(open_) - 1)[node[inside]]
            if not len(node):
                break
            places = np.flatnonzero(open_)
            of, slot, threshold, score = self._best_splits(rows, node, ids[places], tree, ok[places], fail[places], weights)
            at = places[of]
            child = after + 2 * np.arange(len(at))
            gain = (score - purity(ok[at], fail[at], weights)) / (total[0] * weights[0] + total[1] * weights[1])
            for name, values in (("slot", slot), ("threshold", threshold), ("child", child), ("gain", np.maximum(gain, 0.0))):
                level.loc[at, name] = values
            split = np.full(len(places), -1)
            split[of] = np.arange(len(of))
            inside = split[node] >= 0
            rows, number = rows.take(inside), split[node[inside]]
            node = 2 * number + self._goes_right(rows, slot[number], threshold[number])
            ids, after, depth = np.arange(after, after + 2 * len(at)), after + 2 * len(at), depth + 1
        return pd.concat(levels)


def fit_trees(
    rows: DataFrame, numbers: Sequence[str], slots: Mapping[str, int], label: str, key: Sequence[str],
    num_trees: int = 400, seed: int = 42, sample_rows: int = 20_000, max_depth: int | None = None,
) -> DataFrame:
    """The node table of a forest, written to the shared folder.

    ``rows`` holds the number columns, per category a slot number below its count
    in ``slots`` (or that count for none), the 0/1 label and a key that tells the
    rows apart. A tree's sample holds as many draws with replacement as there are
    rows, or ``sample_rows`` of a larger table. The result doesn't depend on how
    the rows are partitioned.
    """
    layout = Layout(tuple(numbers), tuple(slots.items()))
    rate = min(1.0, sample_rows / max(1, rows.count()))
    tasks = -(-num_trees // TREES_PER_TASK)
    grower = Grower(layout, seed, max_depth)
    steps = poisson_steps(rate * TREES_PER_TASK)

    def grow(keys: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        trees = range(int(keys[0]) * TREES_PER_TASK, min(num_trees, (int(keys[0]) + 1) * TREES_PER_TASK))
        draws = np.searchsorted(steps, pdf["draw"].to_numpy(), side="right")
        row = np.repeat(np.arange(len(pdf)), draws)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(draws) - draws, draws)
        tree = (mixed(seed, pdf["hash"].to_numpy()[row], nth) % np.uint64(TREES_PER_TASK)).astype(np.int64)
        fail = pdf["label"].to_numpy() == 1
        x = np.column_stack([pdf[c].to_numpy(float) for c in layout.numbers]) if layout.numbers else np.zeros((len(pdf), 0))
        codes = [pdf[c].to_numpy().astype(np.int64) for c, _ in layout.slots]
        grown = []
        for k, number in enumerate(trees):
            times = np.bincount(row[tree == k], minlength=len(pdf))
            if times.any():
                grown.append(grower.grow(Sample(x, codes, times * ~fail, times * fail).take(times > 0), number))
        nodes = pd.concat(grown) if grown else pd.DataFrame(columns=[c.split()[0] for c in NODES.split(", ")])
        inner = nodes["slot"] >= 0
        return nodes.assign(slot=nodes["slot"].astype("Int32").where(inner), child=nodes["child"].astype("Int32").where(inner))

    task = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task")
    inputs = [F.col(f"`{c}`") for c in (*numbers, *slots)]
    copies = rows.select(*inputs, F.col(label).cast("int").alias("label"), F.xxhash64(F.lit(seed), *key).alias("hash"), task)
    # A row that none of a task's trees draws stays at home.
    drawn = copies.withColumn("draw", F.shiftrightunsigned(F.xxhash64("hash", "task"), 11) * F.lit(2.0**-53)).where(F.col("draw") >= float(steps[0]))
    path = f"{run_dir(rows.sparkSession, 'forest')}/nodes"
    drawn.repartition(tasks, "task").groupBy("task").applyInPandas(grow, NODES).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class Scorer:
    """Mean fail probability of all trees for whole batches.

    Its arrays hold one place per node; ``value`` is a leaf's probability, or else the threshold.
    """

    def __init__(self, nodes: DataFrame, layout: Layout):
        inner = [F.coalesce(c, F.lit(-1)).alias(c) for c in ("slot", "child")]
        value = F.when(F.col("slot").isNull(), F.col("p_fail")).otherwise(F.col("threshold")).alias("value")
        table = nodes.orderBy("tree", "node").select("node", *inner, value).toArrow()
        node, slot, child, self.value = (c.to_numpy() for c in table.columns)
        self.roots = np.flatnonzero(node == 0)
        k = len(layout.numbers)
        self.column, self.code = np.maximum(slot, 0).astype(np.int16), np.full(len(slot), -1, np.int32)
        start = k
        for c, (_, n) in enumerate(layout.slots):
            inside = (slot >= start) & (slot < start + n)
            self.column[inside], self.code[inside] = k + c, slot[inside] - start
            start += n
        tree_start = np.repeat(self.roots, np.diff(np.append(self.roots, len(slot))))
        self.child = np.where(slot >= 0, child + tree_start, -1).astype(np.int32)

    def mean(self, x: np.ndarray) -> np.ndarray:
        """``x`` holds the numbers, then the categories' slot numbers."""
        row = np.repeat(np.arange(len(x)), len(self.roots))
        at, total = np.tile(self.roots, len(x)), np.zeros(len(x))
        while len(at):
            leaf = self.child[at] < 0
            total += np.bincount(row[leaf], self.value[at[leaf]], len(x))
            row, at = row[~leaf], at[~leaf]
            value, code = x[row, self.column[at]], self.code[at]
            at = self.child[at] + np.where(code >= 0, value == code, value > self.value[at])
        return total / max(1, len(self.roots))


@dataclass
class ForestModel:
    """The fitted preprocessing, and the node table that scores what it puts out.

    The nodes reach the executors once, as a broadcast variable. Their number is bounded by the trees and ``sample_rows``.
    """

    preprocessing: PipelineModel
    layout: Layout
    nodes: DataFrame
    output: str

    def transform(self, examples: DataFrame) -> DataFrame:
        rows = self.preprocessing.transform(examples)
        if not hasattr(self, "_scorer"):
            self._scorer = rows.sparkSession.sparkContext.broadcast(Scorer(self.nodes, self.layout))
        scorer, output, columns = self._scorer, self.output, [*self.layout.numbers, *(c for c, _ in self.layout.slots)]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), SCORED_ROWS):
                    part = batch.slice(start, SCORED_ROWS)
                    x = np.column_stack([part.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])
                    yield part.append_column(output, pa.array(scorer.value.mean(x)))

        fields = [StructField(f.name, f.dataType) for f in rows.schema]
        return rows.mapInArrow(score, StructType([*fields, StructField(output, DoubleType())]))

    def save(self, path: str) -> None:
        self.preprocessing.write().overwrite().save(f"{path}/pipeline")
        self.nodes.write.mode("overwrite").parquet(f"{path}/nodes")

    @staticmethod
    def load(spark: SparkSession, path: str, numbers: Sequence[str], slots: Mapping[str, int], output: str) -> ForestModel:
        stages = PipelineModel.read().session(spark).load(f"{path}/pipeline")
        return ForestModel(stages, Layout(tuple(numbers), tuple(slots.items())), spark.read.parquet(f"{path}/nodes"), output)


def importances(nodes: DataFrame) -> DataFrame:
    """(slot, importance): each input's share of a tree's gain, averaged over the trees that split at all."""
    gains = nodes.where("slot IS NOT NULL")
    per_tree = gains.groupBy("tree").agg(F.sum("gain").alias("total")).where("total > 0")
    trees = per_tree.agg(F.count("*").alias("trees"))
    shares = gains.join(per_tree, "tree").groupBy("slot").agg(F.sum(F.col("gain") / F.col("total")).alias("share"))
    return shares.crossJoin(F.broadcast(trees)).select("slot", (F.col("share") / F.col("trees")).alias("importance"))
