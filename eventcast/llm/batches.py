"""Run a Python function over the rows of a table, batch by batch, beside the row's other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

#: Rows and characters that one call handles, so that memory stays bounded with very long texts.
MAX_ROWS, MAX_CHARS = 512, 8_000_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to clash with no column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in order, in slices of few rows and, but for single long texts, few characters."""
    start = size = 0
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    for i, n in enumerate(lengths):
        if i > start and (i - start >= MAX_ROWS or size + n > MAX_CHARS):
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)


def with_result(
    df: DataFrame, text: str, into: str, kind: DataType, prepare: Callable[[], Callable[[pa.RecordBatch], list]]
) -> DataFrame:
    """``df`` with the column ``into``, which replaces one of that name.

    ``prepare`` runs once per task and returns the function that gives one value
    per row of a batch. All other columns pass through as they are.
    """
    others = [f for f in df.schema if f.name.lower() != into.lower()]
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for part in pieces(batch, text):
                values = pa.array(function(part), arrow)
                kept = [part.column(f.name) for f in others]
                yield pa.RecordBatch.from_arrays([*kept, values], [*(f.name for f in others), into])

    return df.mapInArrow(run, StructType([*others, StructField(into, kind)]))


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]
