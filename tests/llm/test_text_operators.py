"""Decontamination, near duplicates, quality, personal data and packing on small tables."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast.llm import decontaminate, packing, personal_data, quality
from eventcast.llm.tokens import CachedEncoder, encoder
from eventcast.llm.words import shingles, word_hashes

DOCS = "doc_id bigint, text string, n_words int, hits string"


def words(*numbers) -> str:
    return " ".join(f"w{n}" for n in numbers)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


class TestBenchmarkPassages:
    def found(self, spark, texts, items):
        docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], DOCS)
        table = spark.createDataFrame(items, "item_id bigint, text string")
        rows = decontaminate.find_benchmark_passages(docs, table, into="hits").orderBy("doc_id").collect()
        return [(r.hits.n_words, r.hits.n_hit, r.hits["items"], [tuple(s) for s in r.hits.spans]) for r in rows]

    def test_windows_short_items_and_offsets(self, spark):
        items = [(7, words(*range(12))), (8, "Short, item!"), (9, None), (10, "?!"), (None, words(*range(12)))]
        text = "É: " + words(0, 1, 2, 3, 4, 5, 6, 7, 8, 9).upper() + ", short -- ITEM."
        got = self.found(spark, [text, words(*range(9)), None, "", words(*range(12)) * 2], items)
        assert got[0] == (13, 12, ["", "7", "8"], [(3, len(text) - 1)])
        assert got[1][1:] == (0, [], []) and got[2] == got[3] == (0, 0, [], [])
        assert got[4][1] == 22  # where the copies meet, two words run together

    def test_blocks_of_a_large_benchmark_give_the_same(self, spark, monkeypatch):
        items = [(i, words(*range(i, i + 11))) for i in range(30)]
        texts = [words(*range(i, i + 25)) for i in range(0, 40, 3)]
        whole = self.found(spark, texts, items)
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)
        assert self.found(spark, texts, items) == whole

    def test_empty_tables(self, spark, empty):
        assert decontaminate.find_benchmark_passages(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
        assert self.found(spark, ["some text"], []) == [(2, 0, [], [])]


def test_word_hashes_follow_the_words():
    texts = ["A b, c", "a B c!", "", "ä-ö", "x" * 3_000_000 + " y"]
    got = word_hashes(texts)
    assert (got[0] == got[1]).all() and [len(w) for w in got] == [3, 3, 0, 2, 2]
    assert len(shingles(got[0], 5)) == 1 and len(shingles(got[2], 5)) == 0


class TestQuality:
    def test_held_out_accuracy(self, spark, small_dir):
        folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
        got = quality.quality_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
        rows = got.where("held_out").collect()
        assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95

    def test_scores_without_labels_texts_or_rows(self, spark, empty):
        labels = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")
        docs = spark.createDataFrame([(1, None, 1, ""), (2, "", 1, ""), (3, "a" * 100_000, 1, "")], DOCS)
        model = quality.fit_quality(docs, labels, "doc_id", "text", "quality")
        assert {r.hits for r in quality.score_quality(docs, model, into="hits").collect()} == {0.5}
        assert quality.score_quality(empty, quality.fit_quality(empty, labels, "doc_id", "text", "quality")).count() == 0


class TestPersonalData:
    # Invented addresses and numbers.
    TEXTS = [
        "mail ann.b@mail.example.org, or +1 (555) 010-9999 now",
        "4111 1111 1111 1111 and 4111 1111 1111 1112; 10.0.0.255 but 10.0.0.256",
        "a@b.c%d@e.f é x@y 1.2.3.4.5.6.7.8 +12 34",
        None, "", "1 2 " * 20_000, "+" * 50_000, "a." * 50_000, "a@" + "b." * 20_000 + "c",
    ]
    PATTERNS = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def expected(self, text: str) -> list[tuple]:
        def valid(kind: str, found: str) -> bool:
            digits = [int(c) for c in found if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            return {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]

        return sorted(
            (m.start(), n, m.end()) for n, (k, p) in enumerate(self.PATTERNS.items()) for m in re.finditer(p, text) if valid(k, m[0])
        )

    def test_certain_spans_equal_plain_matching(self, spark):
        texts = [t for t in self.TEXTS if t is None or len(t) < 70_000 or "@" in t]
        docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], DOCS)
        rows = personal_data.find_personal_data(docs, into="hits").orderBy("doc_id").collect()
        assert [[(s.start, s.kind, s.end) for s in r.hits] for r in rows] == [self.expected(t or "") for t in texts]

    def test_redaction(self, spark):
        docs = spark.createDataFrame([(0, self.TEXTS[0], 1, ""), (1, "clean", 1, "")], DOCS)
        found = personal_data.find_personal_data(docs, into="hits")
        got = found.select(personal_data.redacted(F.col("text"), F.col("hits"))).collect()
        assert [r[0] for r in got] == ["mail [EMAIL], or [PHONE] now", "clean"]

    def test_trees_as_sql_equal_the_model(self, spark, small_dir):
        docs = spark.read.parquet(f"{small_dir}/documents.parquet")
        model = personal_data.fit_span_model(docs, F.col("text"))
        added = personal_data.find_personal_data(docs, into="s", model=model).selectExpr("explode(s) AS s")
        assert added.where("s.certain").count() > 20
        assert added.where("NOT s.certain").count() <= 2
        assert personal_data.fit_span_model(docs.limit(0), F.col("text")) is None

    def test_the_trees_learn_from_every_proposal(self, spark):
        # Addresses are made up for the test.
        docs = spark.range(25_000).select(F.concat(F.lit("from a"), "id", F.lit("@example.org, or b@nowhere")).alias("text"))
        counts = personal_data.described_proposals(docs, F.col("text")).groupBy("label").agg(F.sum("n")).collect()
        assert dict(map(tuple, counts)) == {0.0: 50_000.0}  # a comma belongs to the broad match, and no dot follows the other
        assert personal_data.least_score([(9000, 996, 996), (8000, 4, 0), (7000, 1000, 1000), (10, 100, 0)]) == 0.7


class TestPacking:
    def test_plan_uses_every_length_once(self):
        rng = np.random.default_rng(1)
        for n, capacity in ((0, 64), (1, 64), (3000, 64), (20_000, 256)):
            histogram = np.bincount(rng.integers(1, capacity + 1, n), minlength=capacity + 1)
            chosen, used = packing.plan(histogram, capacity), np.zeros(capacity + 1, np.int64)
            for repeats, lengths in chosen:
                assert sum(lengths) <= capacity
                np.add.at(used, lengths, repeats)
            assert (used == histogram).all()
            least = -(-int(histogram @ np.arange(capacity + 1)) // capacity)
            assert sum(r for r, _ in chosen) <= least * 1.03 + 2

    def test_pieces_cover_their_documents(self, spark, empty):
        path = tokenizer("byte_bpe_50k.json")
        texts = ["one two three", None, "", "a b c d e f " * 40, "one two three", "x"]
        docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], DOCS)
        rows = packing.pack_documents(docs, path, capacity=64).orderBy("id", "piece").collect()
        for i, t in enumerate(texts):
            ids = np.array(encoder(path).tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
            mine = [r for r in rows if r.id == i]
            assert b"".join(r.ids for r in mine) == ids.astype("<u2").tobytes()
            assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine)
            assert all(r.length == 64 for r in mine[1:])
        for s in {r.sequence_id for r in rows}:
            at = 0
            for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
                assert r.offset == at
                at += r.length
            assert at <= 64
        assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_equals_the_library(name):
    fast = CachedEncoder(tokenizer(name))
    rng = np.random.default_rng(2)
    letters = np.array(list("ab Z'é,\n.1— \t́ßs×中 "))
    texts = ["", "".join(letters), *("".join(rng.choice(letters, rng.integers(40))) for _ in range(3000))]
    for token in [t.content for t in fast.tokenizer.get_added_tokens_decoder().values()]:
        texts += [token, f"a text{token}and {token.upper()} more", f"one  {token}\n two"]
    texts.append("the last one")
    assert [x.tolist() for x in fast.encode(texts)] == [fast.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
