"""Adding computed columns to a DataFrame through Arrow batches, without name clashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (names compare without case, as in SQL)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def append_struct(
    df: DataFrame,
    name: str,
    fields: T.StructType,
    compute: Callable[[pa.RecordBatch], pa.StructArray],
    keep: list[str] | None = None,
) -> DataFrame:
    """The rows of ``df`` with one more column ``name``, a struct that ``compute`` makes from each Arrow batch.

    ``keep`` names the input columns to pass on (all by default), so that long texts need not travel back.
    """
    kept = [i for i, c in enumerate(df.columns) if keep is None or c in keep]
    schema = T.StructType([df.schema.fields[i] for i in kept] + [T.StructField(name, fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i) for i in kept), compute(batch)], names=schema.names
                )

    return df.mapInArrow(run, schema)
