"""Align the tokens that two tokenizers cut the same texts into.

Token ends are byte offsets. Where tokens of both end together, the text is cut into
groups, and all tokens of one side in a group are linked with all of the other. One
merge finds the cuts of a whole batch of documents: each document is a lane with a
place in either token list, every step moves all lanes on at once, and finished lanes
drop out. Long documents take several lanes, so that none keeps the others waiting.

How many documents link two ids is counted over the corpus. The most frequent pairs,
whose number is bounded, are looked up where the documents are; the others are joined.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from eventcast.llm.batches import texts, with_result
from eventcast.llm.tokens import CachedEncoder, byte_alphabet
from eventcast.session import run_dir

LANE_TOKENS, PROBES = 256, 16
#: Most pairs that every task holds with their counts.
LOOKED_UP = 1 << 20
#: A pair of ids as one number.
ID_BITS = 32
RESULT = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,pairs:array<bigint>,times:array<bigint>>"


class BytePairs(CachedEncoder):
    """A byte-level vocabulary that takes special tokens in a text as ordinary text, with each token's bytes."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        self.added = []
        back = {c: b for b, c in byte_alphabet().items()}
        known = self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(known.values()) + 1)
        for token, number in known.items():
            self.bytes[number] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()

    def tokens(self, listed: list[str]) -> list[np.ndarray]:
        return self.encode([f" {t}" for t in listed])


class SentencePieces:
    """A sentence-piece vocabulary, which sets a space before the text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        n = self.model.get_piece_size()
        self.bytes = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.model.id_to_piece(list(range(n))))
        ]

    def tokens(self, listed: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(listed, num_threads=1)]


_kept: dict[tuple[type, str], object] = {}


def kept(kind: type, path: str):
    """This process's tokenizer for a file, kept for later tasks."""
    if (kind, path) not in _kept:
        _kept[kind, path] = kind(path)
    return _kept[kind, path]


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Offsets where a lane ends: the end of each document, and now and then one that both sides share."""
    probes = np.arange(LANE_TOKENS, len(ends_a), LANE_TOKENS)[:, None] + np.arange(PROBES)
    offsets = ends_a[np.minimum(probes, len(ends_a) - 1)]
    shared = ends_b[np.minimum(np.searchsorted(ends_b, offsets), len(ends_b) - 1)] == offsets
    return np.union1d(documents, offsets[np.arange(len(offsets)), shared.argmax(axis=1)][shared.any(axis=1)])


def cuts(ends_a: np.ndarray, ends_b: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of either side that end a group, in order, for documents laid end to end.

    ``documents`` holds the offset where each one ends; no two are alike.
    """
    stop = lanes(ends_a, ends_b, documents)
    a, b = (np.append(0, np.searchsorted(ends, stop[:-1]) + 1) for ends in (ends_a, ends_b))
    found_a, found_b = [], []
    while len(stop):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        found_a.append(a[cut])
        found_b.append(b[cut])
        going = ~(cut & (end_a == stop))
        a, b, stop = (a + (end_a <= end_b))[going], (b + (end_b <= end_a))[going], stop[going]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def links(first_a: np.ndarray, n_a: np.ndarray, first_b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of one side and one of the other, group by group."""
    n = n_a * n_b
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    width = np.repeat(n_b, n)
    return np.repeat(first_a, n) + place // width, np.repeat(first_b, n) + place % width


def written(ids: np.ndarray, last: np.ndarray, between: str) -> list[bytes]:
    """Each id in decimal with a comma behind it, or ``between`` behind the last of a group."""
    different, at = np.unique(ids * 2 + last, return_inverse=True)
    forms = np.array([f"{x >> 1}{between if x & 1 else ','}".encode() for x in different.tolist()], object)
    return forms[at].tolist()


class Aligner:
    """Groups and links of texts under two tokenizers."""

    def __init__(self, a: BytePairs, b: SentencePieces):
        self.sides = a, b
        self.sizes = tuple(np.fromiter(map(len, side.bytes), np.int64, len(side.bytes)) for side in self.sides)

    def align(self, listed: list[str]) -> list[dict]:
        none = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "times": []}
        out = [none] * len(listed)
        tokens = [side.tokens(listed) for side in self.sides]
        whole = []
        for i, text in enumerate(listed):
            expected = f" {text}".encode()
            if text and all(b"".join(map(side.bytes.__getitem__, ids[i].tolist())) == expected for side, ids in zip(self.sides, tokens)):
                whole.append(i)
        if whole:
            for i, found in zip(whole, self._align([[ids[i] for i in whole] for ids in tokens])):
                out[i] = found
        return out

    def _align(self, tokens: list[list[np.ndarray]]) -> Iterator[dict]:
        """One result for each document; all have tokens, and both sides the same bytes."""
        a, b = (np.concatenate(ids).astype(np.int64) for ids in tokens)
        ends_a, ends_b = (np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b)))
        to_a, to_b = (np.cumsum([len(ids) for ids in side]) for side in tokens)
        cut_a, cut_b = cuts(ends_a, ends_b, ends_a[to_a - 1])
        first_a, first_b = (np.append(0, cut[:-1] + 1) for cut in (cut_a, cut_b))
        n_a, n_b = cut_a - first_a + 1, cut_b - first_b + 1
        # In the text form, a token of A follows all groups before, and one of B its group's tokens of A, too.
        group_a, group_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        form = np.empty(len(a) + len(b), object)
        form[np.arange(len(a)) + first_b[group_a]] = written(a, np.isin(np.arange(len(a)), cut_a), "|")
        form[np.arange(len(b)) + cut_a[group_b] + 1] = written(b, np.isin(np.arange(len(b)), cut_b), ";")
        ends = np.searchsorted(cut_a, to_a - 1) + 1
        for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            of = slice(start, end)
            at_a, at_b = links(first_a[of], n_a[of], first_b[of], n_b[of])
            pairs, times = np.unique(a[at_a] << ID_BITS | b[at_b], return_counts=True)
            text = b"".join(form[first_a[start] + first_b[start] : to_a[i] + to_b[i]])[:-1]
            yield {
                "n_a": len(tokens[0][i]), "n_b": len(tokens[1][i]), "n_groups": end - start, "n_links": len(at_a),
                "groups_sha256": hashlib.sha256(text).hexdigest(), "pairs": pairs, "times": times,
            }


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents link two ids, and whether no other partner of the A id is linked by more."""
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counted = counted.withColumn("a", F.shiftright("pair", ID_BITS)).checkpoint()
    most = counted.groupBy("a").agg(F.max("documents").alias("most"))
    return counted.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def frequent_pairs(counts: DataFrame, most: int) -> DataFrame:
    """The pairs in at least so many documents that there are ``most`` at most; the bound is a power of two."""
    level = F.floor(F.log2("documents")).cast("int")
    held, least = 0, 64
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return counts.where(level >= least)


def with_counts(aligned: DataFrame, counts: DataFrame, looked_up: int) -> DataFrame:
    """``aligned`` (row, pairs, times and others) with n_best and count_sum in place of the pairs."""
    counts = counts.checkpoint()
    frequent = frequent_pairs(counts, looked_up)
    table = frequent.orderBy("pair").toArrow()
    pair, documents, best = (table.column(c).to_numpy() for c in ("pair", "documents", "best"))

    def prepare() -> Callable[[pa.RecordBatch], list]:
        def add(batch: pa.RecordBatch) -> list[dict]:
            out = []
            for pairs, times in zip(batch.column("pairs"), batch.column("times")):
                pairs, times = pairs.values.to_numpy(), times.values.to_numpy()
                at = np.minimum(np.searchsorted(pair, pairs), max(0, len(pair) - 1))
                known = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
                at = at[known]
                out.append({
                    "n_best": int(times[known] @ best[at]), "count_sum": int(times[known] @ documents[at]),
                    "rare": pairs[~known], "rare_times": times[~known],
                })
            return out

        return add

    kind = DataType.fromDDL("struct<n_best:bigint,count_sum:bigint,rare:array<bigint>,rare_times:array<bigint>>")
    found = with_result(aligned.withColumn("text", F.lit("")), "text", "sums", kind, prepare).drop("text", "pairs", "times")
    rare = found.where(F.size("sums.rare") > 0).select("row", F.explode(F.arrays_zip("sums.rare", "sums.rare_times")).alias("r"))
    rare = rare.select("row", F.col("r.rare").alias("pair"), F.col("r.rare_times").alias("times")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more_sum")
    )
    total = [(F.col(f"sums.{c}") + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))]
    return found.join(rare, "row", "left").select(*(c for c in found.columns if c != "sums"), *total)


def align_tokens(
    docs: DataFrame, byte_pairs: str, sentence_pieces: str, key: str = "doc_id", text: str = "text", looked_up: int = LOOKED_UP
) -> DataFrame:
    """One row per document: key, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum.

    ``byte_pairs`` and ``sentence_pieces`` are tokenizer files. A document has no
    tokens, so zeros and an empty ``groups_sha256``, if its text is null or empty,
    or if one of the tokenizers doesn't give back the text's bytes with a space in
    front. Rows that repeat, or share an id or have none, count one by one.
    """

    def prepare() -> Callable[[pa.RecordBatch], list]:
        aligner = Aligner(kept(BytePairs, byte_pairs), kept(SentencePieces, sentence_pieces))
        return lambda batch: aligner.align(texts(batch, "text"))

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.monotonically_increasing_id().alias("row"))
    target = f"{run_dir(docs.sparkSession, 'alignment')}/documents"
    with_result(rows, "text", "found", DataType.fromDDL(RESULT), prepare).select("row", "key", "found.*").write.parquet(target)
    aligned = docs.sparkSession.read.parquet(target)
    return with_counts(aligned, pair_counts(aligned), looked_up).drop("row").withColumnRenamed("key", key)


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary agree on every document."""
    place = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_tokens(docs, f"{place}/byte_bpe_50k.json", f"{place}/piece_bpe_32k.model")
