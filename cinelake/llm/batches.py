"""Small helpers for Arrow batches of texts and for joins on keys of any frequency."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Text that a task works on at a time.  A longer text is a slice of its own.
SLICE_BYTES = 8 << 20
# Keys held by more than one in this many rows are joined by broadcast; there are fewer of them.
FREQUENT_KEYS = 10_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice take ``most_bytes`` at most, or are one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def row_and_text(docs: DataFrame, keep: Sequence[str] | None, text_col: str) -> tuple[Column, Column, int | None]:
    """Columns ``row``, a struct of ``keep`` (all by default), and ``text`` for a step in Python.

    A text that the row holds isn't sent twice: ``text`` is null then, and the third
    value is the text's place in the row, for :func:`with_texts`.
    """
    keep = list(docs.columns if keep is None else keep)
    row = F.struct(*[F.col(c) for c in keep]).alias("row")
    if text_col in keep and isinstance(docs.schema[text_col].dataType, (StringType, BinaryType)):
        return row, F.lit(None).cast("binary").alias("text"), keep.index(text_col)
    return row, F.col(text_col).cast("binary").alias("text"), None


def with_texts(batches: Iterator[pa.RecordBatch], place: int | None) -> Iterator[pa.RecordBatch]:
    """Fill the column ``text`` from that place of the rows, without copying the texts."""
    for batch in batches:
        if place is not None:
            texts = batch.column("row").field(place).cast(pa.binary())
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        yield batch


def join_classes(rows: DataFrame, classes: DataFrame, key: str, members: str = "members") -> DataFrame:
    """Inner join of ``rows`` with the one row that ``classes`` has for each ``key``.

    ``members`` counts the rows of a class.  A frequent key's rows stay where they are;
    only those of rarer keys are shuffled.
    """
    total = classes.agg(F.sum(members)).first()[0] or 0
    frequent = F.col(members) * FREQUENT_KEYS > total
    hot = classes.where(frequent).drop(members)
    rare = classes.where(~frequent).drop(members)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(rare, key))
