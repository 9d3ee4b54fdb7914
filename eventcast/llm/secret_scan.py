"""Secrets in texts: access tokens, passwords and private keys.

Fixed formats of well-known issuers are certain. Other candidates are values
assigned to a telling name, and long runs without blanks. A random forest votes
on these by how random they look, how much of them the corpus's dictionary covers,
whether they belong to a path or address, and which words stand around them. It
learns from made-up lines: random strings as secrets, against names, paths and
addresses built from the corpus's own words, numbers and checksums. The forest is
applied as one SQL expression, so that documents never leave their rows.
"""

from __future__ import annotations

import json
import random
import string
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.llm.personal_data import printed_trees, spans_of, tree_sum

FIXED = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[\s\S]{0,10000}?-----END [A-Z ]{0,40}PRIVATE KEY-----|[A-Za-z0-9+/=\s]*+)"
    r"|(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|AIza[A-Za-z0-9_-]{35}"
    r"|xox[abprs]-[A-Za-z0-9-]{11,}+|eyJ[A-Za-z0-9_-]{13,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+)(?![A-Za-z0-9])"
)
#: A name that tells of a secret, up to the value assigned to it. Lengths are bounded, so that time grows with the text.
NAMED = (
    r"(?<![A-Za-z0-9_-])(?i:[a-z0-9_-]{0,40}?(?:token|secret|passw(?:or)?d|passphrase|pwd|credential|(?:api|access|private|auth)[_-]?key)"
    r"[a-z0-9_-]{0,20}+[\"']?\s{0,2}(?::=|=>|[:=])\s{0,2}(?:bearer )?|bearer )[\"']?"
)
VALUE = r"[^\s\"',;<>]{6,}+"
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
CANDIDATE = f"{FIXED}|{NAMED}{VALUE}|{RUN}"
#: A text has no candidate if it has neither a run of this length nor, in lower case, one of these words.
LONG, HINTS = "[A-Za-z0-9+/_-]{16}", ["token", "secret", "pass", "pwd", "credential", "key", "bearer"]
#: A value after this is part of a path, an address or embedded data.
PATH = r"(?i)(?:://|[/\\]|www\.|data:)[^\s\"'<>]*$"

FEATURES = ["length", "digits", "capitals", "marks", "vowels", "changes", "distinct", "entropy", "dictionary", "hex", "named", "quoted", "path"]
#: The words next to a candidate are told apart by hash.
NEIGHBOURS, CONTEXT_CHARS = 32, 24
#: The dictionary holds the words that most documents use; made-up lines to learn from.
MAX_WORDS, LINES = 5000, 6000
TREES, DEPTH = 25, 6


def neighbours(before: Column, after: Column) -> Column:
    """Hash numbers of the last two words before and the first one after."""
    words = lambda t: F.filter(F.split(F.lower(t), r"[^\p{L}0-9]+"), lambda w: w != "")
    return F.transform(F.concat(F.slice(F.reverse(words(before)), 1, 2), F.slice(words(after), 1, 1)), lambda w: F.pmod(F.xxhash64(w), F.lit(NEIGHBOURS)))


def candidates(text: Column, dictionary: list[str]) -> Column:
    """Structs of start, end, whether the format is certain, and the features of the value."""

    def valued(s: Column) -> Column:
        fixed = F.rlike(s.text, F.lit(f"^(?:{FIXED})$"))
        value = F.when(fixed, s.text).otherwise(F.regexp_replace(s.text, f"^{NAMED}(?={VALUE}$)", ""))
        return F.struct(s.alias("s"), fixed.alias("fixed"), value.alias("v"))

    def parted(c: Column) -> Column:
        # Equal characters stand together once sorted; words end where letters do and where capitals begin.
        equal = F.regexp_extract_all(F.array_join(F.array_sort(F.split(c.v, "")), ""), F.lit(r"(?s)(.)\1*+"), F.lit(0))
        words = F.split(F.lower(F.regexp_replace(c.v, "(?<=[a-z])(?=[A-Z])", " ")), r"\P{L}+")
        return F.struct(c.s.alias("s"), c.fixed.alias("fixed"), c.v.alias("v"), F.transform(equal, F.length).alias("equal"), words.alias("words"))

    def described(c: Column) -> Column:
        s, v, size = c.s, c.v, F.length(c.v)
        total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, n: a + n)
        share = lambda others: F.length(F.regexp_replace(v, others, "")) / size
        edges = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
        named = size < F.length(s.text)
        values = {
            "length": size, "digits": share("[^0-9]"), "capitals": share("[^A-Z]"), "marks": share("[A-Za-z0-9]"),
            "vowels": share("[^AEIOUaeiou]"), "changes": F.length(F.regexp_replace(v, edges, " ")) / size - 1,
            "distinct": F.size(c.equal), "entropy": F.log2(size) - total(F.transform(c.equal, lambda n: n * F.log2(n))) / size,
            "dictionary": total(F.transform(F.filter(c.words, lambda w: w.isin(dictionary)), F.length)) / size,
            "hex": F.rlike(v, F.lit("^(?:[0-9a-f-]+|[0-9A-F-]+)$")), "named": named,
            "quoted": F.rlike(s.after, F.lit("^[\"'`]")), "path": ~named & F.rlike(s.before, F.lit(PATH)),
        }
        # What names a value is next to it.
        before = F.concat(s.before, F.left(s.text, F.length(s.text) - size))
        return F.struct(
            (s.end - size).alias("start"), s.end.alias("end"), c.fixed.alias("fixed"), neighbours(before, s.after).alias("near"),
            *(F.coalesce(values[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES),
        )

    small = F.lower(text)
    found = F.transform(F.transform(F.transform(spans_of(text, CANDIDATE, CONTEXT_CHARS), valued), parted), described)
    possible = F.rlike(text, F.lit(LONG))
    for word in HINTS:
        possible = possible | small.contains(word)
    return F.when(possible, found).otherwise(F.array())


def feature(span: Column, k: int) -> Column:
    """Input ``k`` of the forest: the features, then whether a neighbouring word has each hash number."""
    return span[FEATURES[k]] if k < len(FEATURES) else F.array_contains(span.near, F.lit(k - len(FEATURES)).cast("bigint")).cast("double")


def made_up_lines(words: list[str], n: int = LINES) -> list[dict]:
    """Lines with one candidate each, and whether it is a secret."""
    rng = random.Random(5)
    hexadecimal, mixed, capitals = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    telling = ["token", "api_key", "password", "client_secret", "ACCESS_TOKEN", "db_password", "auth-key"]
    drawn = lambda letters, least, most: "".join(rng.choices(letters, k=rng.randint(least, most)))
    word = lambda: rng.choice([str.lower, str.lower, str.capitalize, str.upper])(rng.choice(words))

    def name() -> str:
        joined = rng.choice("_-/").join(word() for _ in range(rng.randint(2, 6)))
        return joined + rng.choice(["", "", f"-v{rng.randint(1, 9)}", f"_{rng.randint(1, 2030)}"])

    def line() -> tuple[str, int]:
        quote, sign = rng.choice(["", '"', '"', "'"]), rng.choice([" = ", "=", ": "])
        value = rng.choice([lambda: drawn(hexadecimal, 24, 64), lambda: drawn(mixed, 16, 64), lambda: drawn(mixed + "+/", 20, 88), lambda: drawn(capitals, 16, 40)])
        kind = rng.randrange(12)
        if kind < 3:
            return f"{rng.choice(telling)}{sign}{quote}{value()}{quote}", 1
        if kind == 3:
            short = rng.choice([drawn(mixed + "!#$%&*", 8, 15), word() + drawn(string.digits, 2, 4) + rng.choice(["", "!", "#"])])
            return f"password{sign}{quote}{short}{quote}", 1
        if kind == 4:
            return f'{word()}{sign}"{value()}"', 1
        if kind == 5:
            return f"{word()} {drawn(mixed, 24, 64)} {word()}", 1
        if kind == 6:
            return f"{rng.choice(['commit', 'sha256', 'md5', 'checksum', 'uuid'])}{sign}{quote}{drawn(hexadecimal, 24, 64)}{quote}", 0
        if kind == 7:
            return f"{rng.choice(telling)}{sign}{quote}{rng.choice([name(), word(), drawn(string.digits, 6, 8)])}{quote}", 0
        if kind == 8:
            return f"{word()} {rng.choice([drawn(string.digits, 16, 30), drawn(hexadecimal, 24, 64)])} {word()}", 0
        if kind == 9:
            place = rng.choice([f"https://www.{word()}.com/{word()}?v=", f"http://{word()}.org/{word()}/", f"/{word()}/{word()}.", f"data:image/{word()};base64,"])
            return f"{word()} {quote}{place}{value()}{quote}", 0
        return f"{word()}{rng.choice([' ', sign])}{quote}{name()}{quote}", 0

    return [{"text": text, "label": label} for text, label in (line() for _ in range(n))]


@dataclass
class SecretModel:
    """The weighted trees, and the dictionary that values are held against."""

    trees: list
    dictionary: list[str]

    def accepts(self, span: Column) -> Column:
        return span.fixed | (tree_sum(self.trees, lambda k: feature(span, k)) > 0.5)


def corpus_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The words that most documents use, from whole texts."""
    found = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"\P{L}+"))).alias("w")).where(F.length("w").between(3, 20))
    return [r.w for r in found.groupBy("w").count().orderBy(F.desc("count"), "w").limit(MAX_WORDS).collect()]


def fit_secret_forest(docs: DataFrame, text: str = "text") -> SecretModel:
    """The forest, taught with words of the corpus as what secrets do not look like."""
    words = corpus_words(docs, text) or ["value", "name", "table"]
    lines = json.dumps(made_up_lines(words))
    table = docs.sparkSession.range(1).select(F.explode(F.from_json(F.lit(lines), "array<struct<text:string,label:double>>")).alias("l"))
    rows = table.select(F.explode(candidates(F.col("l.text"), words)).alias("s"), "l.label").where("NOT s.fixed")
    inputs = F.array(*(feature(F.col("s"), k) for k in range(len(FEATURES) + NEIGHBOURS)))
    sample = rows.select(array_to_vector(inputs).alias("features"), "label").checkpoint()
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=5).fit(sample)
    return SecretModel(printed_trees(model.toDebugString, [1 / TREES] * TREES), words)


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array of spans (start, end, certain) in code points, end exclusive, by start.

    ``into`` replaces a column of that name. A null text is empty. A span holds
    the secret itself, without its name and quotes.
    """
    accepted = F.filter(candidates(F.coalesce(F.col(text), F.lit("")), model.dictionary), model.accepts)
    return docs.withColumn(into, F.transform(accepted, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.fixed.alias("certain"))))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_secret_forest(docs))
    places = F.transform("secrets", lambda s: F.concat_ws(":", s.start, s.end))
    return found.select("doc_id", F.size("secrets").cast("long").alias("n_secrets"), F.array_join(places, ",").alias("spans"))
