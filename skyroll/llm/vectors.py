"""Embedding vectors as whole numbers, so that distances and scores are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole components stay below this, so that squared distances of up to 512 components fit in 64 bits.
LARGEST = 1 << 26


def is_usable(vector: str, scale: int = 256) -> Column:
    """Whether a vector is not null and all its components are finite numbers of a usable size."""
    def unusable(x: Column) -> Column:
        return x.isNull() | ~(F.abs(x.cast("double")) * scale < LARGEST)

    return F.col(f"`{vector}`").isNotNull() & ~F.exists(F.col(f"`{vector}`"), unusable)


def whole_components(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) of each component x."""
    return F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale).cast("int"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    width = max(width or 0, int(lengths.max(initial=0)))
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out
