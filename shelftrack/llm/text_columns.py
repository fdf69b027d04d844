"""Compute columns from whole texts, one bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelftrack.llm.arrays import TextSlice, sliced

Results = list[pa.Array]


def from_texts(df: DataFrame, text: str, fields: list[T.StructField],
               start: Callable[[], Callable[[TextSlice, pa.RecordBatch], Results]],
               given: dict[str, Column] | None = None) -> DataFrame:
    """The columns of ``df`` without ``text``, and ``fields`` computed from the texts.

    ``start`` is called once per task and returns the function that turns a slice of texts into
    one array per field; it also sees the columns ``given``. A NULL text counts as empty. A column
    of ``df`` that is called like one of ``fields`` is replaced.
    """
    results = [f.name for f in fields]
    kept = [c for c in df.columns if c != text and c not in results]
    others = F.struct(*kept) if kept else F.struct(F.lit(0).alias("none"))
    rows = df.select(others.alias("others"), F.col(text).alias("text"), *[c.alias(n) for n, c in (given or {}).items()])

    def run(batches):
        compute = start()
        for batch, part in sliced(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(part, batch)], ["others", *results])

    found = rows.mapInArrow(run, T.StructType([rows.schema["others"], *fields]))
    return found.select(*[F.col("others").getField(c).alias(c) for c in kept], *results)
