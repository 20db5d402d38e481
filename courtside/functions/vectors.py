"""Vector expressions: dot products and cosine similarity in double.

Elements are widened to double and summed in element order, so every
engine that sums sequentially gives bit-identical results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column, norm_a: Column | None = None, norm_b: Column | None = None) -> Column:
    """Cosine similarity in [-1, 1]; NULL when either length is 0; unequal sizes fail."""
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    checked = F.when(F.size(a) == F.size(b), dot(a, b)).otherwise(
        F.raise_error(F.lit("vectors of different sizes")).cast("double"))
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), checked / (na * nb))))
