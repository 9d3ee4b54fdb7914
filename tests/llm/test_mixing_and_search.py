"""Mixing of sources and ranked search on small tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from eventcast.llm import lexical_search, mixing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class TestMixing:
    def rows(self):
        """Made up for the test: a large source, small ones, one of blanks only and one that is null."""
        rng = np.random.default_rng(1)
        sizes = {"a": 400, "b": 100, "c": 50, "d": 0, "é": 60, None: 40}
        rows = [(s, "w \t" * int(n)) for s, many in sizes.items() for n in rng.integers(1, 60, many)]
        return [(i, t, s, "clash") for i, (s, t) in enumerate([*rows, ("d", " \n "), ("a", None), ("b", "")])]

    def test_targets_stop_at_the_bound_and_sources_come_near_them(self, spark):
        docs = spark.createDataFrame(self.rows(), "doc_id bigint, text string, source string, size string")
        got = mixing.with_copies(docs, (3, 1, 2), share=1.5).select("source", "mix.*").toPandas()
        sizes = got.groupby("source", dropna=False)["size"].sum()
        weights = dict(zip(["a", "b", "c", "d", "é", None], (3, 1, 2, 3, 1, 2)))
        low, high = 0.0, 1e9  # the level at which all targets together make up the share
        for _ in range(200):
            level = (low + high) / 2
            total = sum(min(2 * n, weights[s if isinstance(s, str) else None] * level) for s, n in sizes.items())
            low, high = (level, high) if total < 1.5 * sizes.sum() else (low, level)
        for source, part in got.groupby("source", dropna=False):
            size, target = part["size"].sum(), part["target"].iloc[0]
            assert (part["source_size"] == size).all() and part["copies"].between(0, 2).all()
            assert target == pytest.approx(min(2 * size, weights[source if isinstance(source, str) else None] * low), rel=1e-6)
            assert (part["size"] * part["copies"]).sum() == pytest.approx(target, rel=0.02)

    def test_the_mix_repeats_whole_rows_and_reruns_agree(self, spark):
        docs = spark.createDataFrame(self.rows(), "doc_id bigint, text string, source string, size string")
        plan = {r.doc_id: r.mix.copies for r in mixing.with_copies(docs, (1, 2), share=1.2).collect()}
        again = Counter(r.doc_id for r in mixing.mixed(docs.repartition(5), (1, 2), share=1.2).select(docs.columns).collect())
        assert again == Counter({k: n for k, n in plan.items() if n})

    def test_repeated_rows_missing_ids_and_empty_tables(self, spark):
        form = "doc_id bigint, text string, source string"
        docs = spark.createDataFrame([(1, "one two", "a"), (1, "one two", "a"), (None, None, None)], form)
        assert mixing.with_copies(docs, (1,), share=2.0).select("mix.copies").collect().count((2,)) == 2
        assert mixing.with_copies(docs.where("false"), (1,)).count() == 0
        with pytest.raises(ValueError):
            mixing.with_copies(docs, (1,), share=2.5)


class TestSearch:
    DOCS = [
        (1, "Red fox, red FOX. Blue whale"), (2, "red fox red fox blue whale"), (3, "the whale"), (4, "?!"), (5, None), (6, ""), (7, "é É fox"),
        (None, "red fox"), (8, "fox " * 3000), (3, "the whale"), (9, "grey goose"),
    ]
    ITEMS = [("q1", "red fox blue"), ("q2", "Red fox whale"), ("q2", "red fox whale red"), (None, "é"), ("q3", "absent"), ("q4", None), ("q5", "?")]

    def plain(self, k):
        def fold(text):
            return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

        docs = [(i, Counter(fold(t))) for i, t in self.DOCS]
        n_docs, n_terms = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
        held = Counter(t for _, c in docs for t in c)
        for item, text in self.ITEMS:
            found = []
            for i, c in docs:
                length = 75 + 25 * c.total() * n_docs // n_terms
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length))
                    for t in fold(text) if c[t]
                )
                if score > 0 and i is not None:
                    found.append((-score, i))
            yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1))

    @pytest.mark.parametrize("k,block", [(20, 1_000_000), (2, 1_000_000), (20, 12)])
    def test_equals_the_plain_version(self, spark, monkeypatch, k, block):
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
        docs = spark.createDataFrame([(i, t, 0) for i, t in self.DOCS], "doc_id bigint, text string, score int").repartition(3)
        items = spark.createDataFrame(self.ITEMS, "item_id string, text string")
        got = [tuple(r) for r in lexical_search.search_items(docs, items, k).collect()]
        assert sorted(got, key=str) == sorted(self.plain(k), key=str)

    def test_shared_sets_leave_every_score_as_it_was(self):
        rng = np.random.default_rng(2)
        items = [[f"t{n}".encode() for n in rng.zipf(1.3, 40) % 50] for _ in range(60)] + [[]]
        graph = lexical_search.QueryGraph(items)
        of_terms = rng.integers(0, 1000, (len(graph.terms), 30))
        expected = np.array([of_terms[[graph.terms[t] for t in item]].sum(axis=0) for item in items if item])
        assert (graph.scores(of_terms) == expected).all()
        assert graph.size - len(graph.terms) + len(graph.flat) < sum(map(len, items))

    def test_empty_tables(self, spark):
        docs, items = spark.createDataFrame(self.DOCS, "doc_id bigint, text string"), spark.createDataFrame(self.ITEMS, "item_id string, text string")
        assert lexical_search.search_items(docs.where("false"), items).count() == 0
        assert lexical_search.search_items(docs, items.where("false")).count() == 0
