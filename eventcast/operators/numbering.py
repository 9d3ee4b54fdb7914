"""Number the rows of a table in sorted order without bringing them together.

Rows are dealt to partitions by value range and sorted there, so that a row's
number is its place within its partition plus the sizes of the partitions
before. Only those sizes, one per partition, are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of ``monotonically_increasing_id`` that hold the place within a partition.
PLACE_BITS = 33


def numbered(df: DataFrame, *order: Column | str, into: str = "position") -> DataFrame:
    """``df`` with each row's 0-based place in ``order`` as a long; equal rows get neighbouring places.

    The sorted rows are checkpointed, as places worked out anew after a lost
    executor could differ from those already counted.
    """
    part, place = f"{into}_part", f"{into}_place"
    clash = {part, place, into} & set(df.columns)
    if clash:
        raise ValueError(f"the table already has columns {sorted(clash)}")
    marked = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = ranged.select("*", F.shiftright(marked, PLACE_BITS).alias(part), marked.bitwiseAND((1 << PLACE_BITS) - 1).alias(place)).checkpoint()
    sizes = kept.groupBy(part).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return kept.join(F.broadcast(sizes.select(part, before.alias(into))), part).select(*df.columns, (F.col(into) + F.col(place)).alias(into))
