"""Tables of vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame) -> DataFrame:
    """Rows whose `embedding` is not empty and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.size("embedding") > 0).where(finite)


def matrix_of(column: pa.Array) -> np.ndarray:
    """One row of doubles per vector; all vectors must have one length."""
    lengths = np.diff(column.offsets.to_numpy())
    if len(lengths) and lengths.min() != lengths.max():
        raise ValueError(f"vectors have from {lengths.min()} to {lengths.max()} components; one length is needed")
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def floored(matrix: np.ndarray, scale: int, largest: float) -> np.ndarray:
    """`floor(scale * x)` as whole numbers; components beyond `largest` would overflow later sums."""
    if np.abs(matrix).max(initial=0) > largest:
        raise ValueError(f"vector components must lie between -{largest:g} and {largest:g}")
    return np.floor(matrix * scale).astype(np.int64)
