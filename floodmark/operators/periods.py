"""Operators for time series with at most one row per group and day or month, which bounds group size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_sum(
    value: Column | str, group_cols: Sequence[str], period_col: str
) -> Column:
    """Return the cumulative sum of ``value`` within each group, ordered by period."""
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def fill_gaps(
    df: DataFrame, group_cols: Sequence[str], period_col: str, unit: str, end_date: date
) -> DataFrame:
    """Forward-fill every missing ``unit`` (day or month) in each group through ``end_date``.

    Filled rows have ``is_gap`` set. No ``period_col`` value may be later than ``end_date``.
    """
    next_period = F.lead(period_col).over(
        Window.partitionBy(*group_cols).orderBy(period_col)
    )
    periods = F.sequence(period_col, "_until", F.expr(f"interval 1 {unit}"))
    return (
        df.withColumn("_until", F.coalesce(F.date_sub(next_period, 1), F.lit(end_date)))
        .withColumn("_period", F.explode(periods))
        .withColumns(
            {
                "is_gap": F.col("_period") != F.col(period_col),
                period_col: F.col("_period"),
            }
        )
        .drop("_until", "_period")
    )
