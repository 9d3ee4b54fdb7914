"""Token shards, web archives, exact search and chat formatting on small tables."""

from __future__ import annotations

import hashlib
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast.llm import chat, nearest, token_store, warc


class TestWaveletMatrix:
    @pytest.mark.parametrize("size", [0, 1, 511, 512, 3000])
    def test_round_trip_and_queries(self, size):
        ids = np.random.default_rng(size).integers(0, 300, size) ** 2
        file = io.BytesIO(b"".join(token_store.shard_bytes(token_store.WaveletMatrix.build(ids), [4], np.array([size]))))
        wavelet, keys, ends = token_store.read_shard(file)
        assert (wavelet.ids() == ids).all() and keys == [4] and ends.tolist() == [size]
        for at in range(0, size, 97):
            token, before = int(ids[at]), int((ids[:at] == ids[at]).sum())
            assert wavelet.access(at) == token
            assert wavelet.count(token, at) == before
            assert wavelet.find(token, before) == at
        assert wavelet.count(3) == 0 == wavelet.count(1 << 40)
        with pytest.raises(IndexError):
            wavelet.find(3, 0)


def test_token_shards_keep_order_and_odd_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_CHARS", 40)
    texts = {9: "the last one", 3: None, 5: "", 4: "a b c", 1: "first of all " * 9}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = token_store.write_token_shards(docs, path, str(tmp_path))
    rows = token_store.read_token_shards(shards, str(tmp_path)).orderBy("key").collect()
    assert shards.count() > 1 and [r.key for r in rows] == sorted(texts)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert rows[1].n_tokens == rows[3].n_tokens == 1
    none = token_store.write_token_shards(docs.limit(0), path, str(tmp_path))
    assert token_store.read_token_shards(none, str(tmp_path)).count() == 0


class TestArchives:
    def written(self, spark, rows, folder):
        pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(2)
        archives = warc.write_archives(pages, folder)
        return {r.page_id: r for r in warc.read_records(archives, folder).collect()}, archives

    def test_revisits_and_odd_pages(self, spark, tmp_path):
        big, small = "é" * 600, "small"
        rows = [(1, "http://a/ b\r\nx", big, ""), (2, None, big, ""), (7, "http://c", big, ""), (3, "u", small, ""), (4, "u", small, ""), (5, "u", None, ""), (6, "u", "\r\n\r\n" * 400, "")]
        got, _ = self.written(spark, rows, str(tmp_path))
        assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
            1: ("revisit", 7), 2: ("revisit", 7), 7: ("response", None), **{k: ("response", None) for k in (3, 4, 5, 6)}
        }
        for page, _, html, _ in rows:
            body = (html or "").encode()
            assert (got[page].payload_bytes, got[page].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert got[1].url == "http://a/%20b%0D%0Ax" and got[2].url == "urn:page:2"

    def test_payloads_come_back_through_the_dictionary(self, tmp_path):
        bodies = [f"<html>page {i} {'common words ' * 30}</html>".encode() for i in range(400)]
        records = (warc.record(i, "u", b, hashlib.sha1(b).hexdigest(), None, "2024-01-01T00:00:00Z") for i, b in enumerate(bodies))
        data = b"".join(warc.archive(records))
        back = [block.partition(b"\r\n\r\n")[2] for _, block in warc.read_archive(io.BytesIO(data))]
        assert back == bodies and data[:4] == b"\x5d\x2a\x4d\x18"

    def test_no_pages(self, spark, tmp_path):
        got, archives = self.written(spark, [], str(tmp_path))
        assert not got and archives.count() == 0


class TestExactTopK:
    def check(self, spark, vectors, queries, k):
        table = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in enumerate(vectors)], "id bigint, v array<bigint>").repartition(3)
        got = {}
        for r in nearest.exact_top_k(table.where(F.col("id").isin(queries)), table, k).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        for q in queries:
            scores = [(-sum(int(a) * int(b) for a, b in zip(v, vectors[q])), i) for i, v in enumerate(vectors) if i != q]
            assert got.get(q, []) == [(i, -s) for s, i in sorted(scores)[:k]]

    def test_equals_brute_force_with_copies_and_clusters(self, spark):
        rng = np.random.default_rng(0)
        centres = rng.integers(-60, 60, (6, 8))
        vectors = [*(centres[rng.integers(6)] + rng.integers(-4, 5, 8) for _ in range(300)), *[centres[0]] * 100]
        self.check(spark, vectors, [0, 50, 320, 399], 20)

    def test_few_rows_and_large_numbers(self, spark):
        self.check(spark, [(1 << 30, 3), (1 << 29, -5), (7, 7)], [0, 2], 20)
        self.check(spark, [(1, 2)], [0], 3)

    def test_odd_vectors_take_no_part(self, spark):
        rows = [([0.5, -0.01],), ([None, 1.0],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), (None,)]
        got = spark.createDataFrame(rows, "e array<float>").select(nearest.whole_numbers("e", 64)).collect()
        assert [r[0] for r in got] == [[32, -1], None, None, None, None]

    def test_no_rows(self, spark):
        none = spark.createDataFrame([], "id bigint, v array<bigint>")
        assert nearest.exact_top_k(none, none, 5).count() == 0


class TestChat:
    LOG = "conversation bigint, message int, seq int, kind string, role string, text string"

    def test_log_is_folded_and_read_back(self, spark):
        # Chat turns made up for the test.
        log = spark.createDataFrame(
            [
                (1, 2, 5, "delta", "assistant", "wrong"), (1, 2, 6, "regenerate", None, None), (1, 2, 8, "delta", None, "<|im_end|>\n"),
                (1, 2, 7, "delta", None, "see <\\|im_start|> "), (1, 1, 1, "delta", "user", "helo"), (1, 1, 2, "edit", None, "hello </s>"),
                (1, 1, 3, "delta", None, "[INST]"), (1, 3, 9, "delta", "odd\n%role", None), (None, 1, 1, "delta", "user", "x"), (1, 1, 4, "other", None, "x"),
            ],
            self.LOG,
        )
        row = chat.format_conversations(chat.final_messages(log)).select(
            "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
        ).first()
        reply = "see <\\|im_start|> <|im_end|>\n"
        assert [tuple(t) for t in row.turns] == [("user", "hello </s>[INST]"), ("assistant", reply), ("odd\n%role", "")]
        assert row.loss == reply
        assert row.formatted.count("<|im_end|>") == 3 and "</s>" not in row.formatted and "[INST]" not in row.formatted

    def test_empty_log(self, spark):
        assert chat.conversation_report(spark.createDataFrame([], self.LOG)).count() == 0
