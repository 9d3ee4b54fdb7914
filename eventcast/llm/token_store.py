"""Token ids in searchable compressed shards.

A shard is one file with a wavelet matrix over the token ids of consecutive
documents: one plane of bits per binary digit, each plane holding the ids in the
order that sorting by the higher digits gives. Counts of ones per block of a
plane answer rank and select, and so reading any position, counting a token
before a position and finding its occurrences need no other copy of the ids.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast.llm.batches import pieces, texts
from eventcast.llm.files import open_file, write_new
from eventcast.llm.tokens import encoder
from eventcast.session import run_dir

BLOCK = 512  # bits between two counts of ones
#: Text characters that one shard is meant to hold.
SHARD_CHARS = 16_000_000


def sorted_order(bits: np.ndarray) -> np.ndarray:
    """Positions of the zeros, then those of the ones."""
    return np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])


class WaveletMatrix:
    """Bit planes from the highest digit down; ``zeros`` has each plane's number of zeros."""

    def __init__(self, planes: list[np.ndarray], zeros: list[int], size: int):
        self.planes, self.zeros, self.size = planes, zeros, size
        self.before = [np.append(0, np.cumsum(np.bitwise_count(p.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.int64))) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        now, planes, zeros = ids.astype(np.uint16 if digits <= 16 else np.uint32), [], []
        for digit in reversed(range(digits)):
            bits = (now & now.dtype.type(1 << digit)) != 0
            packed = np.packbits(bits)
            planes.append(np.pad(packed, (0, -len(packed) % (BLOCK // 8) or (0 if len(packed) else BLOCK // 8))))
            now = now.take(sorted_order(bits))
            zeros.append(len(bits) - int(np.count_nonzero(bits)))
        return cls(planes, zeros, len(ids))

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, rest = divmod(at, BLOCK)
        if not rest:
            return int(self.before[level][block])
        tail = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], count=rest)
        return int(self.before[level][block] + tail.sum())

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = plane[at >> 3] >> (7 - (at & 7)) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` lie below the last plane."""
        first = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, first), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                first, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end``."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the nth (from 0) bit of a kind in a plane."""
        counts = self.before[level] if bit else np.arange(len(self.before[level])) * BLOCK - self.before[level]
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - counts[block]])

    def find(self, token: int, nth: int) -> int:
        """Position of a token's nth occurrence, from 0."""
        first, last = self._range(token, self.size)
        if not 0 <= nth < last - first:
            raise IndexError(f"token {token} occurs {last - first} times")
        at = first + nth
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        now = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = np.unpackbits(plane, count=self.size).view(bool)
            now[zeros:] |= now.dtype.type(1 << digit)
            above = np.empty_like(now)
            above[sorted_order(bits)] = now
            now = above
        return now


def shard_bytes(wavelet: WaveletMatrix, keys: list, ends: np.ndarray) -> Iterator[bytes]:
    """The file: length of the head, head as JSON, document ends, and the compressed planes."""
    import zstandard

    parts = [zstandard.compress(p.tobytes(), 3) for p in [np.asarray(ends, "<i8"), *wavelet.planes]]
    head = json.dumps({"size": wavelet.size, "zeros": wavelet.zeros, "parts": [len(p) for p in parts], "keys": keys}).encode()
    yield len(head).to_bytes(8, "little")
    yield head
    yield from parts


def read_shard(file) -> tuple[WaveletMatrix, list, np.ndarray]:
    """The wavelet matrix, document keys and document ends of an open shard file."""
    import zstandard

    head = json.loads(file.read(int.from_bytes(file.read(8), "little")))
    ends, *planes = (np.frombuffer(zstandard.decompress(file.read(n)), np.uint8) for n in head["parts"])
    return WaveletMatrix(planes, head["zeros"], head["size"]), head["keys"], ends.view("<i8")


def write_token_shards(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 1) -> DataFrame:
    """Encode all texts, write them in ascending order of the integer key, and return (shard, first, n_docs, n_tokens).

    A null text is empty and leaves the end id alone. A null key comes first.
    Each task writes one file of a range of keys; repeated keys stay together.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))
    chars = rows.agg(F.sum(F.length("t"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        keys, ids = [], []
        for batch in batches:
            for part in pieces(batch, "t"):
                keys += part.column("k").to_pylist()
                ids += [np.append(x, end_id).astype(np.uint32) for x in encode(texts(part, "t"))]
        if keys:
            ends = np.cumsum([len(x) for x in ids])
            name = write_new(folder, ".wm", shard_bytes(WaveletMatrix.build(np.concatenate(ids)), keys, ends))
            yield pa.RecordBatch.from_pydict({"shard": [name], "first": pa.array([keys[0]], pa.int64()), "n_docs": [len(keys)], "n_tokens": [int(ends[-1])]})

    dealt = rows.repartitionByRange(chars // SHARD_CHARS + 1, "k").sortWithinPartitions("k")
    return dealt.mapInArrow(write, "shard string, first bigint, n_docs bigint, n_tokens bigint").checkpoint()


def read_token_shards(shards: DataFrame, folder: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document, from the files; ``start`` counts the tokens of all before it."""
    # One row per file of millions of tokens.
    before = Window.orderBy(F.col("first").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("shard").to_pylist(), batch.column("start").to_pylist()):
                with open_file(folder, name) as file:
                    wavelet, keys, ends = read_shard(file)
                documents = np.split(wavelet.ids().astype("<u4"), ends[:-1])
                lengths = np.array([len(d) for d in documents])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths), pa.array([zlib.crc32(d.tobytes()) for d in documents], pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    return placed.repartition(shards.count() or 1, "shard").mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_store_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and read each document's place and checksum back."""
    target = run_dir(spark, "token-shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_token_shards(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, target)
    return read_token_shards(shards, target).withColumnRenamed("key", "doc_id")
