"""Feeding texts to Python in slices of bounded size.

Spark hands a task its rows as Arrow batches of many rows.  Working memory
follows the characters in hand, not the rows, so the helpers here cut every
batch into slices of at most ``MAX_BYTES`` of text.  A single longer text is
a slice of its own and is never cut or shortened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MAX_BYTES = 4_000_000


def text_slices(batch: pa.RecordBatch, max_bytes: int = MAX_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cuts a batch whose last column is a text into slices of bounded size,
    each with its texts as a list (null as the empty text)."""
    texts = batch.column(batch.num_columns - 1)
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and held + size > max_bytes:
            yield _slice(batch, start, row)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield _slice(batch, start, len(sizes))


def _slice(batch: pa.RecordBatch, start: int, stop: int) -> tuple[pa.RecordBatch, list[str]]:
    part = batch.slice(start, stop - start)
    return part, [text or "" for text in part.column(part.num_columns - 1).to_pylist()]


def map_texts(docs: DataFrame, keep: list[str], text: str, schema: T.StructType,
              start: Callable[[], Callable[[list[str]], list]], max_bytes: int = MAX_BYTES,
              keep_text: bool = False) -> DataFrame:
    """Computes columns from every text, beside the columns in ``keep`` and,
    if asked, the text itself.

    ``start`` runs once per task and returns the function that turns a list
    of texts into one sequence of values per field of ``schema``.
    """
    source = docs.select(*[F.col(name) for name in keep], F.col(text).alias("__text"))
    kept = len(keep) + keep_text
    result = T.StructType([*source.schema.fields[:kept], *schema.fields])
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part, texts in text_slices(batch, max_bytes):
                columns = [*part.columns[:kept], *work(texts)]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                     for c, f in zip(columns, arrow)], schema=arrow)

    found = source.mapInArrow(run, result)
    return found.withColumnRenamed("__text", text) if keep_text else found
