"""Efficient ``mapInArrow`` for DataFrames with struct and map columns.

Spark recomputes an Arrow batch's size after every row, and one struct or map costs more than all flat columns combined.
These columns are therefore flattened to plain and list columns for transfer, then rebuilt zero-copy in the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, MapType, StructType

from somnigrid.functions.expressions import identifier

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _parts(column: str, data_type: DataType) -> list[str]:
    if isinstance(data_type, MapType):
        return [f"map_keys({column})", f"map_values({column})"]
    if isinstance(data_type, StructType) and len(data_type):
        flattened_fields = (
            _parts(f"{column}.{identifier(field.name)}", field.dataType)
            for field in data_type
        )
        return [
            f"isnull({column})",
            *(expr for field_exprs in flattened_fields for expr in field_exprs),
        ]
    return [column]


def _unflatten_array(flat_arrays: Iterator[pa.Array], data_type: DataType) -> pa.Array:
    first = next(flat_arrays)
    if isinstance(data_type, MapType):
        return pa.MapArray.from_arrays(
            first.offsets, first.values, next(flat_arrays).values, mask=first.is_null()
        )
    if isinstance(data_type, StructType) and len(data_type):
        return pa.StructArray.from_arrays(
            [_unflatten_array(flat_arrays, field.dataType) for field in data_type],
            data_type.names,
            mask=first,
        )
    return first


def _apply_to_unflattened_batches(
    batches: Iterator[pa.RecordBatch], task: BatchTransform, schema: StructType
) -> Iterator[pa.RecordBatch]:
    def unflatten_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat_arrays = iter(batch.columns)
        return pa.record_batch(
            [_unflatten_array(flat_arrays, field.dataType) for field in schema],
            names=schema.names,
        )

    yield from task(map(unflatten_batch, batches))


def map_in_arrow(
    df: DataFrame, task: BatchTransform, schema: str | StructType
) -> DataFrame:
    """Return the equivalent of ``df.mapInArrow(task, schema)``, flattening structs and maps for transfer."""
    flat_exprs = (
        expr
        for field in df.schema
        for expr in _parts(identifier(field.name), field.dataType)
    )
    flat_df = df.selectExpr(
        *(f"{expr} AS part_{i}" for i, expr in enumerate(flat_exprs))
    )
    return flat_df.mapInArrow(
        partial(_apply_to_unflattened_batches, task=task, schema=df.schema), schema
    )
