"""Rank documents for many word queries at once, sharing the work that queries have in common.

A term that a document holds adds to the score of every item with that term. Items
share terms, so pairs of terms that several items hold are mined, and pairs of such
pairs, until none is left that two items share. This gives a graph in which each
shared set is one node: its partial score is worked out once for a block of
documents, and items add up the few nodes that make them up. The best documents of
each task meet in one ranking per item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast.llm.batches import pieces, texts
from eventcast.llm.decontaminate import words
from eventcast.session import run_dir

#: Benchmark text that is searched for in one scan, in bytes; larger benchmarks take a scan per block.
BLOCK_BYTES = 1_000_000
#: Parts of one item that are looked at for pairs in each turn of the mining. It bounds its time, not the result.
MINED_PARTS = 64
#: Partial scores held at a time.
HELD_SCORES = 4_000_000
POSTINGS = "doc bigint, n bigint, terms array<int>, counts array<bigint>"


class QueryGraph:
    """Items as sums of nodes. The first nodes are the terms, and each later one is the sum of two before it.

    An item holds a term as often as its text does.
    """

    def __init__(self, items: list[list[bytes]]):
        self.terms = {t: n for n, t in enumerate(dict.fromkeys(chain.from_iterable(items)))}
        self.parts = [Counter(self.terms[t] for t in item) for item in items]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while merged := self._shared_pairs(len(self.terms) + sum(len(a) for a, _ in self.levels)):
            self.levels.append(tuple(np.array(merged).T))
        self.size = len(self.terms) + sum(len(a) for a, _ in self.levels)
        flat = [[n for n, times in item.items() for _ in range(times)] for item in self.parts]
        #: Items without terms are never found.
        self.found = np.flatnonzero([len(f) > 0 for f in flat])
        self.flat = np.array(list(chain.from_iterable(flat)), np.int64)
        self.starts = np.cumsum([0, *(len(flat[i]) for i in self.found)])[:-1]

    def _shared_pairs(self, first: int) -> list[tuple[int, int]]:
        """Replace pairs that two or more items share by new nodes, the most frequent first."""
        often = Counter(chain.from_iterable(self.parts))
        pairs: Counter = Counter()
        for item in self.parts:
            pairs.update(combinations(sorted(sorted(item, key=lambda n: (-often[n], n))[:MINED_PARTS]), 2))
        held: dict[int, set[int]] = {}
        for i, item in enumerate(self.parts):
            for n in item:
                held.setdefault(n, set()).add(i)
        merged = []
        for (a, b), n in sorted(pairs.items(), key=lambda p: (-p[1], p[0])):
            if n < 2:
                break
            both = held[a] & held[b]
            if len(both) < 2:
                continue
            for i in both:
                times = min(self.parts[i][a], self.parts[i][b])
                self.parts[i][first + len(merged)] = times
                for x in (a, b):
                    self.parts[i][x] -= times
                    if not self.parts[i][x]:
                        del self.parts[i][x]
                        held[x].discard(i)
            merged.append((a, b))
        return merged

    def scores(self, of_terms: np.ndarray) -> np.ndarray:
        """(found items, documents) from (terms, documents)."""
        held = np.empty((self.size, of_terms.shape[1]), np.int64)
        held[: len(self.terms)] = of_terms
        at = len(self.terms)
        for a, b in self.levels:
            np.add(held[a], held[b], out=held[at : at + len(a)])
            at += len(a)
        return np.add.reduceat(held[self.flat], self.starts, axis=0)


def term_postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """How many terms each document (doc, text) has, and which of the given ones how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sizes, found = [], []
                for text in texts(part, "text"):
                    listed = words(text)
                    sizes.append(len(listed))
                    found.append(Counter(map(terms.get, listed)))
                    found[-1].pop(None, None)
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                numbers, counts = (pa.array(list(chain.from_iterable(v)), kind) for v, kind in ((found, pa.int32()), (map(dict.values, found), pa.int64())))
                lists = [pa.ListArray.from_arrays(ends, v) for v in (numbers, counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sizes, pa.int64()), *lists], ["doc", "n", "terms", "counts"])

    return docs.mapInArrow(run, POSTINGS)


def best_rows(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's ``k`` highest scores, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < k]


def _search(postings: DataFrame, graph: QueryGraph, weight: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(item, doc, score): the best documents of each task for each item."""
    wide = max(1, HELD_SCORES // (graph.size + len(graph.flat)))

    def block(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = part.column("n").to_numpy()
        lists = part.column("terms")
        term, tf = lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy()
        at = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        length = 75 + 25 * n * n_docs // n_terms
        of_terms = np.zeros((len(graph.terms), len(n)), np.int64)
        of_terms[term, at] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[at]))
        score = graph.scores(of_terms)
        item, column = np.nonzero(score)
        return item, part.column("doc").to_numpy()[column], score[item, column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            for start in range(0, len(batch), wide):
                rows = [np.concatenate(pair) for pair in zip(best, block(batch.slice(start, wide)))]
                kept = best_rows(*rows, k)
                best = tuple(column[kept] for column in rows)
        item, doc, score = best
        yield pa.RecordBatch.from_arrays([pa.array(graph.found[item], pa.int32()), pa.array(doc), pa.array(score)], ["item", "doc", "score"])

    return postings.mapInArrow(run, "item int, doc bigint, score bigint")


def search_items(
    docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item, ties to the smaller id.

    Only scores above 0 count, so an item without terms, or with none that
    occurs, has no row. Each row of ``items`` is a query of its own, also if
    ids repeat or are null. Rows of ``docs`` that repeat take a place each;
    those without an id count for the term statistics but are not ranked.
    """
    chosen = items.select(F.col(f"`{item}`").alias("item_id"), F.coalesce(F.col(f"`{item_text}`"), F.lit("")).alias("t"))
    size = chosen.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    found = None
    for number in range(blocks):
        queries = chosen.where(F.pmod(F.xxhash64("item_id", "t"), F.lit(blocks)) == number).collect()
        graph = QueryGraph([words(q.t) for q in queries])
        written = f"{run_dir(docs.sparkSession, 'postings')}/{number}"
        term_postings(rows, graph.terms).write.parquet(written)
        postings = docs.sparkSession.read.parquet(written)
        n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(graph.terms))], np.int64)
        ids = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], f"item int, item_id {dict(chosen.dtypes)['item_id']}")
        known = postings.where("doc IS NOT NULL AND size(terms) > 0")
        best = _search(known, graph, weight, n_docs, n_terms or 1, k) if len(graph.found) else known.selectExpr("0 AS item", "doc", "n AS score").where("false")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
        ranked = best.withColumn("rank", place).where(F.col("rank") <= k).join(ids, "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")
        found = ranked if found is None else found.union(ranked)
    return found


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
