"""Benchmark decontamination: find passages of test questions and answers in documents.

One Aho-Corasick automaton holds every window of ten consecutive words of the
benchmark items. Texts are normalised to lower-case words, each benchmark word
stands for one symbol, and the automaton reads a document's symbols once. The
words found are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from eventcast.llm.batches import free_name, texts, with_result

WINDOW_WORDS = 10
#: Benchmark text that one automaton holds, in bytes; a larger benchmark is scanned for block by block.
BLOCK_BYTES = 8_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and blanks out every other character below U+0080 but digits and letters.
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,words:array<struct<first:int,last:int>>,spans:array<struct<start:int,end:int>>>"


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


class Matcher:
    """The automaton over the windows of (id, text) items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        import ahocorasick

        self.symbols: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        found: dict[str, set[str]] = {}
        for item, text in items:
            line = "".join(self.symbols.setdefault(w, self._symbol()) for w in words(text))
            for i in range(max(1, len(line) - window + 1) if line else 0):
                found.setdefault(line[i : i + window], set()).add(item)
        for line, ids in found.items():
            self.automaton.add_word(line, (len(line), ids))
        if found:
            self.automaton.make_automaton()

    def _symbol(self) -> str:
        n = len(self.symbols) + 1  # 0 stands for all other words
        return chr(n if n < 0xD800 else n + 0x800)

    def scan(self, text: str, before: dict | None) -> dict:
        """Hits of this automaton and those found ``before`` by others."""
        listed, get = words(text), self.symbols.get
        ranges = [(r["first"], r["last"]) for r in before["words"]] if before else []
        items = set(before["items"]) if before else set()
        if len(self.automaton):
            for last, (n, ids) in self.automaton.iter("".join([get(w, "\0") for w in listed])):
                ranges.append((last - n + 1, last))
                items |= ids
        merged: list[list[int]] = []
        for first, last in sorted(ranges):
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = max(last, merged[-1][1])
            else:
                merged.append([first, last])
        at = [m.span() for m in WORD.finditer(text)] if merged else []
        return {
            "n_words": len(listed),
            "n_hit": sum(b - a + 1 for a, b in merged),
            "items": sorted(items),
            "words": [{"first": a, "last": b} for a, b in merged],
            "spans": [{"start": at[a][0], "end": at[b][1]} for a, b in merged],
        }


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    into: str = "benchmark_hits", window: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` with a struct of word count, hit words, items found and spans (code points, end exclusive).

    An item shorter than the window is searched for as a whole; one without
    words matches nothing. A null text has no words. Items that share an id
    count once, and an item without an id counts under the empty string.
    """
    chosen = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("i"), F.coalesce(F.col(item_text), F.lit("")).alias("t"))
    blocks = max(1, -(-(chosen.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // BLOCK_BYTES))
    kind = DataType.fromDDL(RESULT)
    out = docs.drop(into)
    for k in range(blocks):
        block = [(r.i, r.t) for r in chosen.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == k).collect()]

        def prepare(block=block, k=k):
            matcher = Matcher(block, window)

            def scan(batch: pa.RecordBatch) -> list[dict]:
                before = batch.column(into).to_pylist() if k else [None] * len(batch)
                return [matcher.scan(t, b) for t, b in zip(texts(batch, text), before)]

            return scan

        out = with_result(out, text, into, kind, prepare)
    return out


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words inside benchmark passages and the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into="hits")
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
        "hits.spans",
    )


def without_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    hits = free_name(docs, "hits")
    return find_benchmark_passages(docs, benchmark, into=hits).where(F.col(hits)["n_hit"] == 0).drop(hits)
