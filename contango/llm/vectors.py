"""Embedding vectors as whole numbers, so that sums and distances are exact and the same in every run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers beyond this count as this, which keeps squared distances within 64 bits.
LIMIT = 1 << 27


def whole_vectors(vectors: DataFrame, scale: int, size: int | None = None) -> DataFrame:
    """`(vec_id, x)` for rows of `(vec_id, embedding)`: every entry c as floor(scale * c).

    Rows go if the vector is null, holds a null, NaN or infinite entry, or has
    another length than `size`. Repeated rows stay, and so do rows without an id.
    """
    v = vectors["embedding"]
    finite = F.forall(v, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where(v.isNotNull() & finite & (F.lit(True) if size is None else F.size(v) == size))

    def number(c):
        return F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int")

    return kept.select(kept["vec_id"].cast("long").alias("vec_id"), F.transform(kept["embedding"], number).alias("x"))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)
