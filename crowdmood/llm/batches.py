"""Add a column with plain Python, batch by batch, where no SQL function fits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

#: Rows handled at once, so that a batch of long texts stays small in memory.
ROWS = 1024


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_column(df: DataFrame, name: str, kind: DataType, source: str,
                start: Callable[[], Callable[[list], list]]) -> DataFrame:
    """``df`` with column ``name`` computed from column ``source``.

    ``start`` runs once per task and returns the function that turns a list
    of values into the list of results.  A column called ``name`` that is
    already there is replaced.
    """
    kept = [c for c in df.columns if c != name or c == source]
    df = df.select(*[f"`{c}`" for c in kept])
    left = [f for f in df.schema.fields if f.name != name]
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in slices(batches):
            values = pa.array(compute(batch.column(kept.index(source)).to_pylist()), type=arrow)
            columns = [batch.column(kept.index(f.name)) for f in left]
            yield pa.RecordBatch.from_arrays([*columns, values], names=[*(f.name for f in left), name])

    return df.mapInArrow(run, StructType([*left, StructField(name, kind)]))
