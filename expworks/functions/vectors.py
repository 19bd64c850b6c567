"""Vector construction from index/value arrays (no dense expansion)."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from expworks.functions.shipping import ship_by_value


def sparse_vector(size: int, indices: Column, values: Column, one_based: bool = True) -> Column:
    """A sparse vector of a fixed size from parallel index and value arrays.

    Indices must be strictly increasing. With one_based, index i lands at position
    i - 1. Vectors are never expanded to dense form, and they are built a hundred rows at a
    time: an Arrow batch of 10,000 rows would hold all their entries as Python objects.
    """
    shift = 1 if one_based else 0

    def build(idx, val):
        if idx is None or val is None:
            return None
        return Vectors.sparse(size, [int(i) - shift for i in idx], [float(v) for v in val])

    return F.udf(build, VectorUDT(), useArrow=False)(indices, values)



def vector_stats(vec: Column) -> Column:
    """struct(nnz int, value_sum double) of a vector: its stored entries (for a dense vector,
    those that are not zero) and their sum."""
    raw = F.unwrap_udt(vec)
    values = raw["values"]
    stored = F.when(raw["indices"].isNotNull(), F.size(values)).otherwise(F.size(F.filter(values, lambda v: v != 0)))
    total = F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    return F.when(vec.isNotNull(), F.struct(stored.alias("nnz"), total.alias("value_sum")))


ship_by_value(__name__)
