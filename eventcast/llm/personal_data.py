"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Strict patterns find what certainly is personal data. Broad generators propose
further, overlapping spans; gradient-boosted trees score them by format and
context, taught by which proposals the strict patterns confirm; and thresholds
calibrated on rows kept from training select what is redacted besides. The trees
are applied as one SQL expression, so that documents never leave their rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.llm.batches import free_name

#: Strict patterns in the order of kinds. Runs are matched without going back, and start
#: where the leftmost match would, so that time grows with the length of a text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(STRICT)
#: Broad patterns: anything around an at sign, number runs, and number runs without blanks.
BROAD = {
    "mail": r"[^\s@<>\"]++@[^\s@<>\"]++",
    "run": r"[+(]?[0-9][0-9 ().-]{5,}[0-9]",
    "compact": r"(?<![0-9.-])[0-9][0-9.-]{5,}[0-9]",
}
CONTEXT_CHARS = 24
FEATURES = ["digits", "length", "dots", "separators", "plus", "bracket", "at", "luhn", "octets", "word_before", "word_after", "hint"]
HINTS = r"(?i)(tel|phone|call|fax|mobile|card|visa|mail|contact|address|ip|host|server)\W{0,3}(\w+\W+)?$"
#: Share of true spans from a threshold on, and the steps between 0 and 1 in which thresholds are set.
PRECISION, STEPS = 0.995, 10_000


def spans_of(text: Column, pattern: str, after: int = 1) -> Column:
    """All matches as structs of start, end, text, and the characters before and after."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,text:string,before:string,after:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair.gap)
        span = F.struct(
            start.alias("start"), (start + F.length(pair.hit)).alias("end"), pair.hit.alias("text"),
            F.right(pair.gap, F.lit(CONTEXT_CHARS)).alias("before"), F.left(pair.next, F.lit(after)).alias("after"),
        )
        return F.struct((start + F.length(pair.hit)).alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), F.slice(gaps, 2, F.size(gaps)).alias("next"))
    found = F.aggregate(
        F.filter(pairs, lambda p: p.hit.isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s.spans
    )
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(empty)


def where_present(text: Column, mail: Column, numbers: list[Column]) -> Column:
    """One array of the spans; the patterns are only tried on texts that hold an at sign or a digit at all."""
    return F.concat(
        F.when(text.contains("@"), mail).otherwise(F.array()),
        F.when(F.rlike(text, F.lit("[0-9]")), F.concat(*numbers)).otherwise(F.array()),
    )


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Null without digits."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).try_cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def octets_fit(text: Column) -> Column:
    """Four numbers up to 255 with dots between."""
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.rlike(text, F.lit(rf"^{octet}(?:\.{octet}){{3}}$"))


def strict_spans(text: Column) -> Column:
    """The certain spans as structs of start, kind number and end."""
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: octets_fit(s.text),
        "card": lambda s: passes_luhn(digits_of(s.text)),
        "phone": lambda s: F.length(digits_of(s.text)).between(10, 15),
    }

    def placed(number: int):
        return lambda s: F.struct(s.start.alias("start"), F.lit(number).alias("kind"), s.end.alias("end"))

    mail, *numbers = (F.transform(F.filter(spans_of(text, STRICT[k]), valid[k]), placed(n)) for n, k in enumerate(KINDS))
    return F.array_sort(where_present(text, mail, numbers))


def code(span: Column) -> Column:
    """Start and end in one number, which arrays compare fast."""
    return F.shiftleft(span.start.cast("bigint"), 32) + span.end


def proposals(text: Column) -> Column:
    """Spans of the broad generators with their features."""

    def described(s: Column) -> Column:
        digits, flag = digits_of(s.text), lambda c: c.cast("double")
        values = {
            "digits": F.length(digits), "length": F.length(s.text),
            "dots": F.length(s.text) - F.length(F.replace(s.text, F.lit("."), F.lit(""))),
            "separators": F.length(F.regexp_replace(s.text, "[^ ()-]", "")),
            "plus": s.text.startswith("+"), "bracket": s.text.contains("("), "at": s.text.contains("@"),
            "luhn": passes_luhn(digits), "octets": octets_fit(s.text),
            "word_before": F.rlike(s.before, F.lit(r"\w$")), "word_after": F.rlike(s.after, F.lit(r"^\w")),
            "hint": F.rlike(s.before, F.lit(HINTS)),
        }
        return F.struct(s.start.alias("start"), s.end.alias("end"), *(F.coalesce(flag(values[f]), F.lit(0.0)).alias(f) for f in FEATURES))

    mail, *numbers = (F.transform(spans_of(text, p), described) for p in BROAD.values())
    return F.array_distinct(where_present(text, mail, numbers))


@dataclass
class SpanModel:
    """The weighted trees over a span's features, and the least score for mail-like and number-like spans."""

    trees: list
    thresholds: tuple[float, float]

    def accepts(self, span: Column) -> Column:
        margin = tree_sum(self.trees, lambda k: span[FEATURES[k]])
        score = 1 / (1 + F.exp(-2 * margin))
        return score >= F.when(span.at > 0, self.thresholds[0]).otherwise(self.thresholds[1])


def printed_trees(text: str, weights: list[float]) -> list[tuple[float, list]]:
    """Nested [feature, threshold, left, right] or leaf values from the model's printed form."""
    lines = [line.strip() for line in text.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def node():
        line = lines.pop(0)
        if line.startswith("Predict"):
            return float(line.split(": ")[1])
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = node()
        lines.pop(0)
        return [int(feature), float(limit), left, node()]

    return [(w, node()) for w in weights]


def tree_sum(trees: list, feature: Callable[[int], Column]) -> Column:
    """The weighted sum of the trees' values; ``feature`` gives the input of a number."""

    def value(node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        return F.when(feature(node[0]) <= node[1], value(node[2])).otherwise(value(node[3]))

    return sum((w * value(tree) for w, tree in trees), F.lit(0.0))


def least_score(counts: list[tuple[int, int, int]]) -> float:
    """The smallest score from which on the share of true spans stays at the wanted precision; 2 if there is none.

    ``counts`` holds a step of the score, and how many spans and how many true ones score there.
    """
    best, spans, true = 2.0, 0, 0
    for step, n, n_true in sorted(counts, reverse=True):
        spans, true = spans + n, true + n_true
        if true >= PRECISION * spans:
            best = step / STEPS
    return best


def described_proposals(docs: DataFrame, text: Column) -> DataFrame:
    """How often each combination of features occurs among all proposals, confirmed by the strict patterns (label 1) or not.

    Every third proposal, by hash, is held out from training.
    """
    body = F.coalesce(text, F.lit(""))
    found = docs.select(proposals(body).alias("p"), F.transform(strict_spans(body), code).alias("true")).where(F.size("p") > 0)
    rows = found.select(F.explode("p").alias("s"), "true").select(
        *(F.col(f"s.{f}") for f in FEATURES),
        F.array_contains("true", code(F.col("s"))).cast("double").alias("label"),
        (F.pmod(F.xxhash64("s", F.size("true")), F.lit(3)) == 0).alias("held"),
    )
    return rows.groupBy(*FEATURES, "label", "held").agg(F.count("*").cast("double").alias("n"))


def fit_span_model(docs: DataFrame, text: str) -> SpanModel | None:
    """Teach the trees which proposals the strict patterns confirm; None if there is nothing to tell apart.

    All proposals of all documents count, as weights of the different combinations of features.
    """
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described_proposals(docs, text))
    table = table.select("features", "label", "held", "n", (F.col("at") > 0).alias("mail")).checkpoint()
    if {r.label for r in table.where("NOT held").select("label").distinct().collect()} != {0.0, 1.0}:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=3, seed=5, weightCol="n").fit(table.where("NOT held"))
    step = F.floor(vector_to_array("probability")[1] * STEPS).alias("step")
    scored = model.transform(table.where("held")).groupBy("mail", step).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("true"))
    counts = scored.collect()
    mail, number = ([(r.step, r.n, r.true) for r in counts if r.mail == kind] for kind in (True, False))
    return SpanModel(printed_trees(model.toDebugString, list(model.treeWeights)), (least_score(mail), least_score(number)))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data", model: SpanModel | None = None) -> DataFrame:
    """``docs`` with an array of spans (start, kind, end, certain) in code points, end exclusive, by start.

    ``into`` replaces a column of that name. A null text is empty. Certain spans
    always stay; a span that the model adds never overlaps one of them, and of
    two added spans that overlap, the longer stays, or else the first.
    """
    names = [free_name(docs, name) for name in ("certain_spans", "added_spans", "new_spans")]
    body, (certain, added, new) = F.coalesce(F.col(text), F.lit("")), map(F.col, names)
    out = docs.withColumn(names[0], strict_spans(body))
    final = F.transform(certain, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), F.lit(True).alias("certain")))
    if model is None:
        return out.withColumn(into, final).drop(names[0])
    overlap = lambda a, b: (a.start < b.end) & (b.start < a.end)
    better = lambda a, b: (a.end - a.start > b.end - b.start) | ((a.end - a.start == b.end - b.start) & (a.start < b.start))
    kind = lambda s: F.when(s["at"] > 0, 0).when(s.octets > 0, 1).when(s.digits >= 14, 2).otherwise(3)
    likely = F.transform(F.filter(proposals(body), model.accepts), lambda s: F.struct(s.start.alias("start"), kind(s).alias("kind"), s.end.alias("end"), code(s).alias("code")))
    out = out.withColumn(names[1], likely).withColumn(names[2], F.array_except(F.transform(added, lambda s: s.code), F.transform(certain, code)))
    out = out.withColumn(names[1], F.when(F.size(new) == 0, F.slice(added, 1, 0)).otherwise(
        F.filter(added, lambda s: F.array_contains(new, s.code) & ~F.exists(certain, lambda c: overlap(s, c)))
    ))
    kept = F.filter(added, lambda s: ~F.exists(added, lambda o: overlap(s, o) & better(o, s)))
    extra = F.transform(kept, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), F.lit(False).alias("certain")))
    return out.withColumn(into, F.array_sort(F.concat(final, F.array_distinct(extra)))).drop(*names)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans give one replacement."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def add(state: Column, s: Column) -> Column:
        fresh = F.concat(F.substring(text, state.at + 1, s.start - state.at), F.element_at(names, s.kind + 1))
        parts = F.when(s.start >= state.at, F.concat(state.parts, F.array(fresh))).otherwise(state.parts)
        return F.struct(F.greatest(state.at, s.end).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(spans, start, add, lambda s: F.concat(F.array_join(s.parts, ""), F.substring(text, s.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, into="spans", model=fit_span_model(docs, "text")).drop("text")
    certain = F.filter("spans", lambda s: s.certain)
    kinds = F.transform(certain, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{k}") for n, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced and ``n_chars`` counted anew."""
    spans = free_name(docs, "spans")
    found = find_personal_data(docs, into=spans, model=fit_span_model(docs, "text"))
    clean = found.withColumn("text", redacted(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
