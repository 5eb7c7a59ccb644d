"""Run array code over a column, in slices small enough to bound a task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

ArrayFunction = Callable[[pa.Array], pa.Array]

SLICE_VALUES = 2**20
SLICE_ROWS = 2048


def iter_slices(values: pa.Array, max_values: int = SLICE_VALUES) -> Iterator[slice]:
    """Cut strings or lists into runs of about ``max_values`` bytes or elements. No row is ever split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    weights = np.maximum(lengths.fill_null(0).to_numpy(), max_values // SLICE_ROWS)
    cuts = np.flatnonzero(np.diff(np.cumsum(weights) // max_values)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(values)])
    )


def map_column(
    function: ArrayFunction,
    column: Column | str,
    result_type: str,
    streamed: bool = False,
) -> Column:
    """Apply a function from an Arrow array to one of equal length.

    Results larger than their input are best ``streamed`` back slice by slice. That takes a Python worker
    per call, whereas plain calls in one projection share theirs.
    """

    def per_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(values[part]) for values in batches for part in iter_slices(values)
        )

    def per_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(per_slice([values])))

    # Marked so, the call is not repeated for each filter and field that uses its result.
    return arrow_udf(
        per_slice if streamed else per_batch, result_type
    ).asNondeterministic()(column)


def map_texts(
    function: ArrayFunction,
    text: Column | str,
    result_type: str,
    streamed: bool = False,
) -> Column:
    """Like :func:`map_column`, with null texts passed as empty ones and invalid UTF-8 as U+FFFD."""
    return map_column(
        function, coalesce(make_valid_utf8(text), lit("")), result_type, streamed
    )
