"""Token alignment against a plain version of its definition."""

from __future__ import annotations

import bisect
import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast.llm import alignment

#: Made up for the test: special tokens as text, the pieces' own blank mark, runs of blanks, other scripts.
TEXTS = [
    "The quick brown fox", "The quick brown fox", "say <|endoftext|> or </s> twice", "a▁b", "  \n\n\t spaced   out  ", " ", "", None,
    "naïve Größe, 中文字符 и кириллица 🎉🎉", "x" * 3000, "word, " * 5000, "\x00 zero", "1234567890 12.5%",
]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_groups(a, b, text):
    """Token ids of either side by group, from the two libraries; none where the bytes differ."""
    if not text:
        return None
    ids = [a.tokenizer.encode(f" {text}", add_special_tokens=False).ids, b.model.encode(text)]
    parts = [[side.bytes[i] for i in listed] for side, listed in zip((a, b), ids)]
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return None
    ends = [list(accumulate(map(len, p))) for p in parts]
    both = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in both]
    for side in (0, 1):
        for number, end in zip(ids[side], ends[side]):
            groups[bisect.bisect_left(both, end)][side].append(number)
    return groups


def plain_alignment(texts):
    a, b = alignment.BytePairs(files()[0]), alignment.SentencePieces(files()[1])
    found = [plain_groups(a, b, t) for t in texts]
    linked = [Counter((x, y) for xs, ys in groups or [] for x in xs for y in ys) for groups in found]
    documents = Counter(pair for pairs in linked for pair in pairs)
    most: dict = {}
    for (x, _), n in documents.items():
        most[x] = max(n, most.get(x, 0))
    for i, (groups, pairs) in enumerate(zip(found, linked)):
        if not groups:
            yield i, 0, 0, 0, 0, 0, 0, ""
            continue
        text = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        best = sum(n for (x, y), n in pairs.items() if documents[x, y] == most[x])
        total = sum(n * documents[p] for p, n in pairs.items())
        sizes = sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups)
        yield i, *sizes, len(groups), pairs.total(), best, total, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("looked_up", [alignment.LOOKED_UP, 4, 0])
def test_equals_the_plain_version_however_many_pairs_are_looked_up(spark, looked_up):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a string")
    got = alignment.align_tokens(docs, *files(), looked_up=looked_up).select(COLUMNS).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == list(plain_alignment(TEXTS))


def test_rows_that_repeat_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id bigint, text string")
    got = alignment.align_tokens(docs, *files())
    assert got.count() == 3 and got.select(F.min(F.col("count_sum") / F.col("n_links"))).first()[0] == 3.0
    assert alignment.align_tokens(docs.where("false"), *files()).count() == 0


def test_cuts_of_random_token_ends_are_their_common_ends():
    rng = np.random.default_rng(5)
    documents = np.cumsum(rng.integers(1, 4000, 60))
    a, b = (np.union1d(documents, rng.integers(1, documents[-1], 40_000)) for _ in range(2))
    cut_a, cut_b = alignment.cuts(a, b, documents)
    common = np.intersect1d(a, b)
    assert (a[cut_a] == common).all() and (b[cut_b] == common).all()
