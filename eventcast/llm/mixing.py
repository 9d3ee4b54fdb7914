"""Mix sources to target weights by repeating their documents.

The words of each source are added up, and a source's target over its size is
the rate at which its documents repeat. A document is taken as often as the whole
part of the rate says, and once more with a probability equal to the fraction,
drawn from a hash of the document. Draws under several seeds are compared in one
scan, and each source uses the seed that brings it closest to its target: a few
long documents could otherwise leave a source far from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators.numbering import numbered

#: Words are runs of anything but blanks and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 64


def text_size(text: str) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """(source, size, weight): sources in code-point order, null last, take the weights in turn."""
    places = numbered(sizes, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in cycle)), (F.col("position") % len(cycle)).cast("int") + 1)
    return places.select("source", "size", weight.alias("weight"))


def source_targets(weighted: DataFrame, share: float, most: float) -> DataFrame:
    """``weighted`` with each source's ``target``: ``share`` times all sizes, dealt by weight.

    A target stops at ``most`` times the source's size, and the excess is dealt to
    the others by weight until none is above. Only sums reach the driver.
    """
    if not 0 <= share <= most:
        raise ValueError(f"sources can't give {share} times their size if each gives {most} times at most")
    full, level, before = F.col("size") * most, 0.0, None
    total = share * (weighted.agg(F.sum("size")).first()[0] or 0)
    while level != before:
        stops = full <= F.col("weight") * level
        capped, open_ = weighted.agg(F.sum(F.when(stops, full)), F.sum(F.when(~stops, F.col("weight")))).first()
        before, level = level, max(level, (total - (capped or 0)) / open_) if open_ else level
    return weighted.withColumn("target", F.least(full, F.col("weight") * level))


def with_copies(
    docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, source: str = "source", text: str = "text",
    into: str = "mix", seed: int = 0,
) -> DataFrame:
    """``docs`` with a struct of size, source_size, target and copies, the times that the mix takes the document.

    ``weights`` go to the sources in code-point order, in turn; documents without
    a source form one of their own, the last. A document without words changes no
    sum and is taken like any other. Rows that are alike in all columns are drawn
    alike. The struct replaces a column of its name.
    """
    columns = [c for c in docs.columns if c != into]
    key = F.xxhash64(*(F.col(f"`{c}`") for c, kind in docs.dtypes if c != into and "map<" not in kind and kind != "variant"))
    sized = docs.select(F.struct(*(f"`{c}`" for c in columns)).alias("row"), F.col(f"`{source}`").alias("source"), text_size(f"`{text}`").alias("size"), key.alias("key"))
    narrow = sized.select("source", "size", "key").checkpoint()

    def drawn(number: Column) -> Column:
        """Whether the hash, as a number from 0 to 1, lies below the rate's fraction."""
        return F.shiftrightunsigned(F.xxhash64("key", number), 11) * F.lit(2.0**-53) < F.col("rate") - F.floor("rate")

    targets = source_targets(cycled_weights(narrow.groupBy("source").agg(F.sum("size").alias("size")), weights), share, most)
    rate = F.coalesce(F.try_divide("target", F.col("size").cast("double")), F.lit(0.0))
    rates = targets.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target", rate.alias("rate")).checkpoint()
    same = F.col("source").eqNullSafe(F.col("of"))
    tries = [F.sum(F.when(drawn(F.lit(seed + k)), F.col("size")).otherwise(0)).alias(f"n{k}") for k in range(SEEDS)]
    sums = narrow.join(rates, same).groupBy("of").agg(F.first("rate").alias("rate"), F.first("source_size").alias("source_size"), *tries)
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    closest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"n{k}") - wanted), F.lit(seed + k).alias("seed")) for k in range(SEEDS))))
    chosen = sums.select(F.col("of").alias("chosen_of"), closest["seed"].alias("seed"))
    plan = rates.join(chosen, F.col("of").eqNullSafe(F.col("chosen_of"))).drop("chosen_of").checkpoint()
    copies = F.floor("rate") + drawn(F.col("seed")).cast("long")
    mix = F.struct("size", "source_size", "target", copies.alias("copies"))
    return sized.join(plan, same).select("row.*", mix.alias(into))


def mixed(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    planned = with_copies(docs, weights, share, most, source, text, into="mix_plan")
    return planned.withColumn("mix_plan", F.explode(F.array_repeat(F.lit(1), F.col("mix_plan.copies").cast("int")))).drop("mix_plan")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, if the sources weigh 3, 1, 2 in turn and give 150 % of all words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    mix = with_copies(docs, (3, 1, 2), share=1.5)
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)
