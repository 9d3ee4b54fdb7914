"""Exact class-balanced L2 logistic regression by distributed Newton steps.

The objective is ½‖β‖² + C · Σ wᵢ · lossᵢ with an unpenalised intercept. With
one-hot blocks that each sum to one, the data alone cannot tell the intercept
from the block coefficients; only the small penalty pins that direction, and
the objective is so flat along it that first-order methods stop well short of
the optimum. Newton's method converges there in a handful of passes.

A row is a few numbers and one slot per category, so the Hessian holds an entry
only for a number and a slot, or for two slots that occur together. Each pass is
one Spark job that sums those entries by task and then by position; their number
grows with the slots, never with their square. The driver solves the sparse
system by conjugate gradients.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entry kinds beside Hessian entries, in the place of the row number.
LOSS, GRADIENT = -2, -1


@dataclass(frozen=True)
class Layout:
    """Where coefficients lie: the numbers first, then each category's slots, the intercept last."""

    numbers: tuple[str, ...]
    slots: tuple[tuple[str, int], ...]

    @property
    def size(self) -> int:
        return len(self.numbers) + sum(n for _, n in self.slots) + 1

    def rows(self, pdf: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
        """Dense columns with the intercept last, and each category's coefficient position (-1 if unseen)."""
        dense = np.column_stack([*(pdf[c].to_numpy(dtype=float) for c in self.numbers), np.ones(len(pdf))])
        start, places = len(self.numbers), []
        for column, n in self.slots:
            slot = pdf[column].to_numpy().astype(np.int64)
            places.append(np.where(slot < n, start + slot, -1))
            start += n
        return dense, places


def _partial_sums(layout: Layout, label: str, weight: str, theta: np.ndarray):
    dense_at = np.append(np.arange(len(layout.numbers)), layout.size - 1)

    def entries(pdf: pd.DataFrame) -> Iterator[tuple]:
        x, places = layout.rows(pdf)
        y, w = pdf[label].to_numpy(dtype=float), pdf[weight].to_numpy(dtype=float)
        margin = x @ theta[dense_at] + sum(np.where(p >= 0, theta[p], 0.0) for p in places)
        p = 0.5 * (1.0 + np.tanh(0.5 * margin))
        # -y log p - (1 - y) log(1 - p), written to stay finite for large margins.
        yield [LOSS], [0], [np.sum(w * (np.logaddexp(0.0, margin) - y * margin))]
        slope, curve = w * (p - y), w * p * (1.0 - p)
        yield np.full(len(dense_at), GRADIENT), dense_at, x.T @ slope
        yield np.repeat(dense_at, len(dense_at)), np.tile(dense_at, len(dense_at)), ((x.T * curve) @ x).ravel()
        for n, a in enumerate(places):
            seen = a >= 0
            slots, at = np.unique(a[seen], return_inverse=True)
            yield np.full(len(slots), GRADIENT), slots, np.bincount(at, slope[seen], len(slots))
            for k, position in enumerate(dense_at):
                sums = np.bincount(at, (curve * x[:, k])[seen], len(slots))
                yield slots, np.full(len(slots), position), sums
                yield np.full(len(slots), position), slots, sums
            yield slots, slots, np.bincount(at, curve[seen], len(slots))
            for b in places[:n]:
                both = seen & (b >= 0)
                pairs, at_pair = np.unique(a[both] * layout.size + b[both], return_inverse=True)
                sums = np.bincount(at_pair, curve[both], len(pairs))
                yield pairs // layout.size, pairs % layout.size, sums
                yield pairs % layout.size, pairs // layout.size, sums

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                i, j, v = (np.concatenate(part) for part in zip(*entries(pdf)))
                yield pd.DataFrame({"i": i.astype(np.int64), "j": j.astype(np.int64), "v": v})

    return run


@dataclass
class Sums:
    """Loss, gradient and sparse Hessian of the weighted data term."""

    loss: float
    gradient: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, x: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * x[self.column], len(x))


def _pass(rows: DataFrame, layout: Layout, label: str, weight: str, theta: np.ndarray) -> Sums:
    summed = (
        rows.mapInPandas(_partial_sums(layout, label, weight, theta), "i long, j long, v double")
        .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    )
    i, j, v = (summed[c].to_numpy() for c in ("i", "j", "v"))
    gradient = np.zeros(layout.size)
    gradient[j[i == GRADIENT]] = v[i == GRADIENT]
    hessian = i >= 0
    return Sums(float(v[i == LOSS].sum()), gradient, i[hessian], j[hessian], v[hessian])


def solve(times, diagonal: np.ndarray, right: np.ndarray, tolerance: float = 1e-14) -> np.ndarray:
    """Conjugate gradients, scaled by the diagonal, for a positive definite system."""
    x, rest = np.zeros_like(right), right.copy()
    z = rest / diagonal
    direction, rho = z.copy(), rest @ z
    goal = tolerance**2 * max(rho, 1e-300)
    for _ in range(20 * len(right) + 100):
        if rho <= goal:
            break
        product = times(direction)
        step = rho / (direction @ product)
        x += step * direction
        rest -= step * product
        z = rest / diagonal
        rho, before = rest @ z, rho
        direction = z + rho / before * direction
    return x


def fit_newton(
    rows: DataFrame,
    numbers: Sequence[str],
    slots: Mapping[str, int],
    label: str,
    weight: str,
    c: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> tuple[np.ndarray, float, int]:
    """Coefficients, intercept and number of passes of the penalised fit.

    ``rows`` holds the number columns, per category a slot number below its
    count in ``slots`` (or that count for none), the 0/1 label and the example
    weight. A step that raises the objective is halved.
    """
    layout = Layout(tuple(numbers), tuple(slots.items()))
    data = rows.select(*(F.col(f"`{x}`") for x in (*numbers, *slots)), label, weight).persist(StorageLevel.MEMORY_AND_DISK)
    penalty = np.ones(layout.size)
    penalty[-1] = 0.0
    theta = np.zeros(layout.size)

    def objective(at: np.ndarray, sums: Sums) -> float:
        return 0.5 * at @ (penalty * at) + c * sums.loss

    try:
        sums, passes = _pass(data, layout, label, weight, theta), 1
        for _ in range(max_iter):
            own = sums.row == sums.column
            diagonal = penalty + c * np.bincount(sums.row[own], sums.value[own], layout.size)
            step = solve(lambda x: penalty * x + c * sums.times(x), np.maximum(diagonal, 1e-300), penalty * theta + c * sums.gradient)
            before, scale = objective(theta, sums), 1.0
            while True:
                candidate = theta - scale * step
                new = _pass(data, layout, label, weight, candidate)
                passes += 1
                if objective(candidate, new) <= before + 1e-12 * max(1.0, abs(before)) or scale < 1e-6:
                    break
                scale *= 0.5
            theta, sums = candidate, new
            if np.max(np.abs(scale * step)) < tol:
                break
        else:
            raise RuntimeError(f"logistic regression has not converged in {max_iter} steps")
    finally:
        data.unpersist()
    return theta[:-1], float(theta[-1]), passes


def score_sql(numbers: Sequence[str], slots: Mapping[str, int], coefficients: Sequence[float], intercept: float, output: str) -> str:
    """A ``SQLTransformer`` statement adding the fail probability of a fitted model."""
    terms, start = [f"CAST('{float(intercept)!r}' AS DOUBLE)"], len(numbers)
    terms += [f"CAST('{float(b)!r}' AS DOUBLE) * `{name}`" for name, b in zip(numbers, coefficients)]
    for column, n in slots.items():
        # One constant array per category; the last place is for unseen values.
        listed = ",".join(repr(float(b)) for b in [*coefficients[start : start + n], 0.0])
        terms.append(f"element_at(CAST(split('{listed}', ',') AS ARRAY<DOUBLE>), CAST(`{column}` AS INT) + 1)")
        start += n
    return f"SELECT *, 1.0D / (1.0D + exp(-({' + '.join(terms)}))) AS {output} FROM __THIS__"
