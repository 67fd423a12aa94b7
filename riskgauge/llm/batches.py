"""Helpers for running NumPy code over texts in slices, keeping task memory bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgauge.llm.arrays import run_offsets

SLICE_SIZE = 2**20
# Even an empty value uses memory in the per-row arrays.
_ROW_OVERHEAD = 256

Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[[Iterator[pa.Array]], Iterable[Sequence]]


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with the Unicode replacement character."""
    return F.make_valid_utf8(column).alias(column)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row ranges of about ``size`` bytes or list elements, keeping values whole."""
    is_list = isinstance(values, (pa.ListArray, pa.LargeListArray))
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    cumulative_sizes = np.cumsum(
        lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD, dtype=np.int64
    )
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(cumulative_sizes // size).tolist())
    )


def split_batches(batches: Batches, size: int = SLICE_SIZE) -> Batches:
    """Split record batches so that each holds about ``size`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], size)
    )


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: BatchFunction,
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing any with the same names.

    ``compute`` runs once per task. For each slice of ``column`` it yields one array per new column.
    Only ``column`` is serialised to Python, so the others can have any type and can still be pruned.
    """
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in compute(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch, size)
        ):
            yield pa.StructArray.from_arrays(list(arrays), names)

    is_text = df.select(column).dtypes[0][1] == "string"
    results = compute_udf(F.make_valid_utf8(column) if is_text else column)
    # The inline generator stops a later filter on the new columns from evaluating the UDF twice.
    return df.drop(*names).select("*", F.inline(F.array(results)))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an Arrow column of lists of length ``width`` to a matrix."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), width)
