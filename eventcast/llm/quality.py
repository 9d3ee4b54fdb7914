"""Quality classifier by nearest-neighbour voting in a latent semantic space.

A text's terms are triples of neighbouring character classes (small, capital,
digit, blank, and each punctuation mark by itself) and words said twice in a row,
so that the space describes how a text is written in any language. Term weights are TF-IDF; the latent space
is the span of the largest singular vectors over labelled texts. Every document
is compared with every labelled vector, block by block, and the most similar
ones vote, weighted by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventcast.llm.batches import free_name, pieces, texts, with_result
from eventcast.llm.words import word_hashes

TERMS, REPEAT_TERMS, DIMENSIONS, NEIGHBOURS = 1024, 32, 48, 7
#: Labelled texts that the space is fitted to and that vote; the choice is by hash of the document id.
MAX_LABELLED = 6000
KEEP_SCORE = 0.3


def character_classes() -> np.ndarray:
    """Class of each byte: letters beyond ASCII count as small, each ASCII mark is its own class."""
    kind = np.arange(256) + 8
    kind[128:] = kind[97:123] = 1
    kind[65:91] = 2
    kind[48:58] = 3
    return kind.astype(np.uint32)


CLASSES = character_classes()


def term_counts(batch: list[str]) -> np.ndarray:
    """Texts × terms: how often each hashed triple of character classes, and each hashed repeated word, occurs."""
    data = [np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in batch]
    owner = np.repeat(np.arange(len(data)), [max(0, len(d) - 2) for d in data])
    terms = []
    for d in data:
        c = CLASSES[d]
        if len(c) > 2:
            terms.append(((c[:-2] * 69_069 + c[1:-1] * 1_664_525 + c[2:] * 22_695_477) * np.uint32(2_654_435_761)) >> np.uint32(22))
    flat = owner * TERMS + np.concatenate(terms) if terms else np.zeros(0, np.int64)
    counts = np.bincount(flat.astype(np.int64), minlength=len(data) * TERMS).reshape(len(data), TERMS)
    for row, w in zip(counts, word_hashes(batch)):
        again = w[1:][w[1:] == w[:-1]] % np.uint64(REPEAT_TERMS)
        row[:REPEAT_TERMS] += np.bincount(again.astype(np.int64), minlength=REPEAT_TERMS)
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Term weights, the latent space, and the labelled vectors that vote."""

    idf: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(np.log1p(counts) * self.idf).astype(np.float32) @ self.space)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the neighbours' similarity that belongs to label 1; without neighbours, the share of label 1."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.embed(counts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64)
        total = weight.sum(axis=1)
        vote = (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 0, vote, self.labels.mean()), 0, 1)


def fit(counts: np.ndarray, labels: np.ndarray, idf: np.ndarray) -> QualityModel:
    weighted = unit(np.log1p(counts) * idf).astype(np.float32)
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(idf, vectors[:, ::-1][:, :DIMENSIONS].astype(np.float32), np.zeros((0, DIMENSIONS), np.float32), labels)
    model.vectors = model.embed(counts).astype(np.float32)
    return model


def document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Share of all documents that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for part in pieces(batch, text):
                held += (term_counts(texts(part, text)) > 0).sum(axis=0)
                rows += len(part)
        yield pa.RecordBatch.from_pydict({"term": np.arange(TERMS + 1), "n": np.append(held, rows)})

    parts = docs.select(text).mapInArrow(run, "term bigint, n bigint")
    found = {r.term: r.n for r in parts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return np.array([found.get(t, 0) for t in range(TERMS)]) / max(1, found.get(TERMS, 0))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = MAX_LABELLED) -> QualityModel:
    """Fit on ``most`` labelled documents at most; rows without a label teach nothing."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("k"), F.col(label).cast("double").alias("y"))
        .orderBy(F.xxhash64("k"), "k", "y").limit(most)
    )
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "t"):
                counts = term_counts(texts(part, "t")).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"y": part.column("y"), "counts": [c.tobytes() for c in counts]})

    found = sorted((r.counts, r.y) for r in rows.mapInArrow(run, "y double, counts binary").collect())
    counts = np.frombuffer(b"".join(c for c, _ in found), np.int32).reshape(-1, TERMS)
    idf = 1 - np.log(np.maximum(document_frequencies(docs, text), 1e-3))
    return fit(counts, np.array([y for _, y in found]), idf)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with the neighbours' vote from 0 to 1 for label 1.

    A null text counts as empty. A text without any term gets the share of
    label 1 among the labelled texts, and 0.5 if there are none.
    """

    def prepare():
        return lambda batch: model.score(term_counts(texts(batch, text)))

    return with_result(docs, text, into, DoubleType(), prepare)


def held_out(key: str) -> Column:
    """One document in five, by checksum of its id, never teaches the classifier."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    scored = score_quality(docs, fit_quality(docs, labels, "doc_id", "text", "quality"), into="score")
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def without_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose score reaches the keeping threshold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    model = fit_quality(docs, labels, "doc_id", "text", "quality")
    score = free_name(docs, "score")
    return score_quality(docs, model, into=score).where(F.col(score) >= KEEP_SCORE).drop(score)
