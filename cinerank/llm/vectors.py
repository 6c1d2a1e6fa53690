"""Embedding columns as numpy matrices, shared by the operators on vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_width(vectors: DataFrame, column: str = "embedding") -> int:
    """Length of the longest vector (a one-number aggregate), at least 1."""
    return max(vectors.agg(F.max(F.size(column))).first()[0] or 1, 1)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros.

    A null component becomes NaN, and a null vector a row of NaN.
    """
    lists = column.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[rows, places] = lists.flatten().to_numpy(zero_copy_only=False)
    out[pc.is_null(column).to_numpy(zero_copy_only=False)] = np.nan
    return out


def directions(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, and which of them have a direction.

    Vectors that are null, zero or hold a null or non-finite component have
    none; their rows are zeros.
    """
    out = matrix(column, width)
    largest = np.abs(out).max(axis=1)
    usable = np.isfinite(largest) & (largest > 0)
    out[~usable] = 0
    out[usable] /= largest[usable, None]
    out[usable] /= np.linalg.norm(out[usable], axis=1)[:, None]
    return out, usable
