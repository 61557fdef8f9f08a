"""Dense-vector arithmetic on ``array<float>`` columns, evaluated in double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(features: Column) -> Column:
    return F.transform(features, lambda x: x.cast("double"))


def dot(left: Column, right: Column, size: int = None) -> Column:
    """Dot product of two equally long numeric arrays, in double.

    With ``size`` (an upper bound on the array length) the sum is unrolled
    into plain arithmetic on ``get(array, i)``, which compiles into the
    generated code of its stage; positions past an array's end count 0.
    Without it, an array lambda handles any length.
    """
    if size is not None:
        terms = [
            F.coalesce(F.get(left, i).cast("double") * F.get(right, i).cast("double"), F.lit(0.0))
            for i in range(int(size))
        ]
        total = F.lit(0.0)
        for term in terms:
            total = total + term
        return total
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def max_length(df, col: str = "features") -> int:
    """Longest array in a column: one small aggregate, used to unroll dot products."""
    n = df.agg(F.max(F.size(col))).first()[0]
    return int(n or 0)


def norm(features: Column, size: int = None) -> Column:
    return F.sqrt(dot(features, features, size))


def cosine(dot_product: Column, left_norm: Column, right_norm: Column) -> Column:
    """Cosine from a dot product and both norms; null when a norm is zero.

    The ratio is clamped to [-1, 1] so rounding cannot push a self-pair or a
    copy above 1.
    """
    ratio = dot_product / (left_norm * right_norm)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return F.when((left_norm > 0) & (right_norm > 0), clamped)
