"""Exact quantiles of measures with any number of different values.

Each pass over the data is one aggregate: it counts the values below and inside the
range that still holds a wanted value, and sketches the inside by evenly spaced
approximate quantiles. Their rank error is bounded, so that the next range holds the
wanted value for certain, with about a hundredth of the values. What is left in the end
fits in one short array. No pass keeps a counter per value or shuffles rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Steps of the sketch, its accuracy in parts of a step, and how many values are few enough to list.
STEPS, PER_STEP, FEW = 512, 8, 4096


class Selection:
    """Search for the two values around one column's quantile.

    Values equal to a bound of the range are counted apart from those inside. So each
    pass leaves fewer inside, however often a value is repeated.
    """

    def __init__(self, column: str, quantile: float):
        self.column, self.quantile = column, quantile
        self.low = self.high = self.total = self.size = None
        self.found: dict[int, float] = {}

    def ranks(self) -> list[int]:
        if self.total == 0:
            return []
        place = self.quantile * (self.total - 1)
        return [math.floor(place), math.ceil(place)]

    def open(self) -> bool:
        return self.total is None or any(r not in self.found for r in self.ranks())

    def listed(self) -> bool:
        """Whether the range lies within one whose few values have been counted."""
        return self.size is not None and self.size <= FEW

    def counts(self) -> Column:
        x = F.nanvl(F.col(self.column).cast("double"), F.lit(None))
        upto, inside = F.lit(False), x.isNotNull()
        if self.low is not None:
            upto, inside = x <= self.low, (x > self.low) & (x < self.high)
        inner = F.when(inside, x)
        grid = F.array(*(F.lit(k / STEPS) for k in range(STEPS + 1)))
        values = F.sort_array(F.collect_list(inner)) if self.listed() else F.percentile_approx(inner, grid, F.lit(STEPS * PER_STEP))
        return F.struct(F.count_if(upto).alias("upto"), F.count(inner).alias("inside"), values.alias("values"))

    def narrow(self, seen: Row) -> None:
        """Take in what a pass has counted."""
        if self.total is None:
            self.total = seen.inside
        inner = []
        for rank in self.ranks():
            at = rank - seen.upto
            if at < 0:
                self.found.setdefault(rank, self.low)
            elif at >= seen.inside:
                self.found.setdefault(rank, self.high)
            elif self.listed():
                self.found.setdefault(rank, seen["values"][at])
            else:
                inner.append(at / seen.inside * STEPS)
        if inner:
            self.low = seen["values"][max(0, math.floor(min(inner)) - 1)]
            self.high = seen["values"][min(STEPS, math.ceil(max(inner)) + 2)]
        self.size = seen.inside

    def value(self) -> float | None:
        if not self.total:
            return None
        place, (first, last) = self.quantile * (self.total - 1), self.ranks()
        a, b = self.found[first], self.found[last]
        return a if a == b else (last - place) * a + (place - first) * b


def exact_quantiles(df: DataFrame, columns: Sequence[str], quantile: float = 0.5) -> dict[str, tuple[int, float | None]]:
    """Number of values and exact quantile of each numeric column, interpolated between neighbours.

    Nulls and NaN are left out; a column without values has no quantile. Values are
    compared as doubles. ``df`` is read a few times, so store it if it is costly.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"quantile {quantile} is not between 0 and 1")
    searches = [Selection(c, quantile) for c in columns]
    while wanted := [s for s in searches if s.open()]:
        row = df.agg(*(s.counts().alias(f"s{i}") for i, s in enumerate(wanted))).first()
        for s, seen in zip(wanted, row):
            s.narrow(seen)
    return {s.column: (s.total, s.value()) for s in searches}
