"""Running a Python function over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, batch_rows: int = 20_000
) -> DataFrame:
    """Apply ``function`` to the stream of a partition's rows; it yields tuples of ``schema``.

    Rows come and go one Arrow batch at a time, so a partition is never held
    whole.  Large rows need fewer ``batch_rows``.
    """
    fields = _parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from to_batches(function(rows), fields, batch_rows)

    return df.mapInArrow(run, fields)


def keep_texts(docs: DataFrame, chosen: Callable[[list[str | None]], Iterable[bool]]) -> DataFrame:
    """The documents, in their own columns, whose text is chosen; texts come one Arrow batch at a time."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chosen(batch.column(text).to_pylist()), pa.bool_()))

    # Spark can't pass on columns with a dot in their name, so they are numbered meanwhile.
    plain = docs.toDF(*(f"column{i}" for i in range(len(docs.columns))))
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)


def lowest_hashes(share: Column) -> Column:
    """Whether a row's ``doc_id`` is among the lowest hashes that make up about this share of all."""
    return F.xxhash64("doc_id") / 2.0**64 + 0.5 < share


def to_batches(rows: Iterable[tuple], fields: StructType, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` tuples."""
    schema, held = to_arrow_schema(fields), []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
