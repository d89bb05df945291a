"""Apply a function over Arrow batches that adds columns to each row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names, in any letter case."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def add_columns(df: DataFrame, fields: dict[str, T.DataType],
                compute: Callable[[pa.RecordBatch], dict[str, list | pa.Array]],
                drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns ``fields``, which ``compute`` returns for each
    Arrow batch. They replace input columns of the same name in any letter
    case; columns in ``drop`` are read by ``compute`` but not returned."""
    taken = {n.lower() for n in fields} | {n.lower() for n in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    schema = T.StructType([*kept, *[T.StructField(n, t) for n, t in fields.items()]])
    names = [f.name for f in kept]
    order = list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = {n: to_arrow_type(t) for n, t in fields.items()}
        for batch in batches:
            new = compute(batch)
            arrays = [new[n] if isinstance(new[n], pa.Array) else pa.array(new[n], types[n]) for n in order]
            yield pa.record_batch([*[batch.column(n) for n in names], *arrays], names=[*names, *order])

    return df.mapInArrow(run, schema)
