"""Exact distribution statistics that scale: rank quantiles via value histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                   probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group: the value at rank ceil(p * n) of the sorted non-NULL values.

    Rows are first counted per (group, value) with map-side combining, so
    the window only sees each group's distinct values (a few hundred minutes
    of delay), never its rows; a hot group costs no more than a small one.
    Groups without a non-NULL value are absent; join them back if needed.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = hist.select(*keys, value,
                      F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                      F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"))
    aggs = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(p)), F.col(value)))
            .alias(name) for name, p in probs.items()]
    return cum.groupBy(*keys).agg(*aggs)
