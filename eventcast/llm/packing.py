"""Pack token sequences of documents into training sequences of a fixed capacity.

The lengths of all pieces form a histogram that is as long as the capacity,
whatever the size of the corpus. Patterns of up to three lengths that fill a
sequence are enumerated, non-negative least squares finds how often to repeat
each so that together they use up the histogram, the counts are rounded down,
and what is left is packed best fit first, longest piece first. The plan says
which rank within a length goes where, and a ranked join carries it out.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventcast.llm.batches import pieces, texts
from eventcast.llm.tokens import encoder

CAPACITY = 2048
STEPS = 300
#: Pieces that one ranking group holds on average.
GROUP_ROWS = 20_000


def patterns(capacity: int) -> np.ndarray:
    """All sets of one to three lengths, each row in descending order with 0 for none, that fill the capacity."""
    a = np.arange(1, capacity + 1)
    rows = [np.array([[capacity, 0, 0]])]
    pairs = a[(a >= capacity - a) & (a < capacity)]
    rows.append(np.stack([pairs, capacity - pairs, 0 * pairs], axis=1))
    for x in range(-(-capacity // 3), capacity - 1):
        y = np.arange(-(-(capacity - x) // 2), min(x, capacity - x - 1) + 1)
        rows.append(np.stack([np.full_like(y, x), y, capacity - x - y], axis=1))
    return np.concatenate(rows)


def repeat_counts(rows: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: how often to use each pattern."""
    present = (histogram[rows] > 0) | (rows == 0)
    rows = np.where(present.all(axis=1, keepdims=True), rows, 0)
    target = histogram.astype(float)
    target[0] = 0

    def uses(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(rows[:, k], x, len(target)) for k in range(rows.shape[1]))
        out[0] = 0
        return out

    # No eigenvalue exceeds the largest row sum of the pattern matrix times its transpose.
    degree = uses(np.ones(len(rows)))
    step = 1 / max(1.0, sum(np.where(rows[:, k] > 0, degree[rows[:, k]], 0) for k in range(rows.shape[1])).max())
    x = ahead = np.zeros(len(rows))
    momentum = 1.0
    for _ in range(steps):
        gap = uses(ahead) - target
        gap[0] = 0
        new = np.maximum(0, ahead - step * sum(gap[rows[:, k]] for k in range(rows.shape[1])))
        later = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / later * (new - x)
        x, momentum = new, later
    return np.where(rows[:, 0] > 0, x, 0)


def plan(histogram: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) that together use each length exactly as often as the histogram says."""
    left = histogram.astype(np.int64).copy()
    rows = patterns(capacity)
    counts = np.floor(repeat_counts(rows, histogram)).astype(np.int64)
    out = []
    for i in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        lengths, needs = np.unique(rows[i][rows[i] > 0], return_counts=True)
        if n := int(min(counts[i], (left[lengths] // needs).min())):
            left[lengths] -= n * needs
            out.append((n, rows[i][rows[i] > 0].tolist()))
    while left[1:].any():
        longest = int(np.flatnonzero(left)[-1])
        chosen, room, rest = [longest], capacity - longest, left.copy()
        rest[longest] -= 1
        while room and (fits := np.flatnonzero(rest[: room + 1])).size:
            chosen.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            room -= int(fits[-1])
        lengths, needs = np.unique(chosen, return_counts=True)
        n = int((left[lengths] // needs).min())
        left[lengths] -= n * needs
        out.append((n, chosen))
    return out


def runs(chosen: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): the ranks from there on take one sequence each."""
    used: dict[int, int] = {}
    out: dict[int, list] = {}
    sequence = 0
    for n, lengths in chosen:
        offset = 0
        for length in lengths:
            out.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + n
            offset += length
        sequence += n
    return {length: np.array(rows, np.int64) for length, rows in out.items()}


def tokenised_pieces(docs: DataFrame, tokenizer: str, key: str, text: str, end_id: int, capacity: int) -> DataFrame:
    """(id, piece, start, length, ids, ids_crc32): token ids of each text and its end, cut from the back if too long.

    ``ids`` holds little-endian unsigned integers, of 16 bits if the vocabulary
    allows and of 32 otherwise; the checksum is always that of 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        stored = "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            for part in pieces(batch, "t"):
                owner, number, start, ids = [], [], [], []
                for k, x in enumerate(encode(texts(part, "t"))):
                    x = np.append(x, np.int32(end_id))
                    cuts = [0, *range(len(x) % capacity or capacity, len(x), capacity)]
                    owner += [k] * len(cuts)
                    number += range(len(cuts))
                    start += cuts
                    ids += np.split(x, cuts[1:])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(owner)),
                        pa.array(number, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([x.astype(stored).tobytes() for x in ids], pa.binary()),
                        pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                    ],
                    ["id", "piece", "start", "length", "ids", "ids_crc32"],
                )

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("t"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint")


def packed(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``; takes (id, piece, length, …) with lengths from 1 to the capacity.

    Pieces of one length are interchangeable. They are ranked in groups by hash,
    so that a length shared by a large part of the corpus is spread over tasks.
    """
    by_length = {r.length: r.n for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(by_length)] = list(by_length.values())
    places, names = runs(plan(histogram, capacity)), rows.columns
    groups = int(histogram.sum() // GROUP_ROWS) + 1

    grouped = rows.withColumn("_group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_group").orderBy("id", "piece")
    ranked = grouped.withColumn("_rank", F.row_number().over(order) - 1).join(first, ["length", "_group"])
    ranked = ranked.select(*rows.columns, (F.col("_rank") + F.col("_first")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for n in np.unique(length):
                mine, table = length == n, places[int(n)]
                at = np.searchsorted(table[:, 0], rank[mine], side="right") - 1
                sequence[mine] = table[at, 1] + rank[mine] - table[at, 0]
                offset[mine] = table[at, 2]
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(place, StructType([*rows.schema, *added]))


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0, capacity: int = CAPACITY, with_ids: bool = True
) -> DataFrame:
    """Each piece of a document with its place in a training sequence.

    A null text counts as empty and consists of the end id alone. Rows that
    share an id are packed like others.
    """
    cut = tokenised_pieces(docs, tokenizer, key, text, end_id, capacity)
    return packed((cut if with_ids else cut.drop("ids")).checkpoint(), capacity)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, tokenizer_file(), with_ids=False).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return pack_documents(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")
