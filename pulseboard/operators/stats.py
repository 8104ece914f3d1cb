"""Correlation as an aggregate expression that never throws and never returns NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation: covar_samp / (stddev_samp(x) * stddev_samp(y)).

    Null for fewer than two pairs or a constant series (zero deviation); clamped to
    [-1, 1] against rounding.
    """
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    # greatest/least skip nulls, so the null case is kept apart explicitly.
    return F.when(r.isNotNull() & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
