"""Helpers for tables of vectors: usable rows and bounded blocks of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not NULL, no NULL or non-finite part, not all zero."""
    v = vector.cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(rows: list | np.ndarray) -> np.ndarray:
    """Vectors as the rows of a double matrix."""
    return np.array([np.asarray(r, dtype=np.float64) for r in rows])


def norms(m: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", m, m))


def cosines(a: np.ndarray, b: np.ndarray, norm_a: np.ndarray, norm_b: np.ndarray) -> np.ndarray:
    """Row-wise cosine in double precision; equal inputs always give equal results."""
    return np.einsum("ij,ij->i", a, b) / (norm_a * norm_b)


def block_count(df: DataFrame, size: int) -> int:
    """How many blocks of about ``size`` rows a table makes."""
    return max(1, -(-df.count() // size))
