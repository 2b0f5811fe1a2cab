"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialbook.llm.ragged import lengths_to_offsets

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


class WorkerCachedBroadcast:
    """A broadcast value that is deserialised once per Python worker.

    Later tasks on the worker reuse the same object, so a tokenizer is loaded once and its cache
    stays warm. Results must not depend on state left by earlier tasks.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> Any:
        """Return this worker's copy of the value, deserialising it on first access."""
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a limit.

    The JVM and the Python worker each hold about two copies of a batch. At Spark's default size,
    that is hundreds of megabytes per task for text data. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES - SLICE_BYTES // 4)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def slices(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in the ``sized_by`` column.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
                start + 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` (see :func:`slices`).

    ``func`` must return the columns of ``schema_ddl``, keyed by name.
    """
    schema = arrow_schema(schema_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, sized_by):
            yield pa.RecordBatch.from_pydict(func(batch), schema)

    return df.mapInArrow(map_partition, schema_ddl)


def sum_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    sized_by: str,
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``func`` returns for the :func:`slices` of ``df``.

    Each task computes a partial sum, and these are added element-wise in a shuffle. Only one array
    is collected to the driver, regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, slices(batches, sized_by)), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
