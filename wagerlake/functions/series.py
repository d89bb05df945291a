"""Fold of an exponentially weighted moving average over an ordered array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ewma_fold(history: Column, alpha: float) -> Column:
    """EWMA of an ordered array (oldest first): ``e = alpha * x + (1 - alpha) * e``.

    The average starts at the oldest value, so it is recomputed from scratch for
    every array it is given. An empty or NULL array gives NULL."""
    first = F.try_element_at(history, F.lit(1)).cast("double")
    rest = F.slice(history, 2, F.greatest(F.size(history) - 1, F.lit(1)))
    rest = F.when(F.size(history) > 1, rest).otherwise(F.array().cast("array<double>"))
    return F.when(F.size(history) > 0, F.aggregate(
        rest.cast("array<double>"), first,
        lambda e, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * e))
