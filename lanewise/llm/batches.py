"""Helpers for running Python UDFs on Arrow batches with bounded memory usage."""

from __future__ import annotations

import pickle
import typing
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_SLICE_BYTES = 2 * 1024 * 1024


def iter_slices(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch into slices of at most `_SLICE_BYTES`. An oversized row gets its own slice."""
    if batch.nbytes <= _SLICE_BYTES or len(batch) == 1:
        yield batch
    else:
        midpoint = len(batch) // 2
        yield from iter_slices(batch[:midpoint])
        yield from iter_slices(batch[midpoint:])


def make_vectorized_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to one batch slice at a time."""

    def run(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
            pa.default_memory_pool().release_unused()

    # The optimizer may duplicate a deterministic UDF call in each filter and projection using it.
    return F.arrow_udf(run, from_arrow_type(return_type)).asNondeterministic()


def make_elementwise_udf(
    func: Callable, return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each value in a batch."""
    return make_vectorized_udf(
        lambda values: pa.array([func(x) for x in values.to_pylist()], return_type),
        return_type,
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, with its code. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even if its class cannot be imported."""

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
