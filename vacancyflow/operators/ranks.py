"""Compute exact running totals and quantiles without shuffling an entire group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.storage import materialize

_BANDS_PER_LOG_UNIT = 1024


def amount_band(amount: Column | str) -> Column:
    """Map a finite, non-negative amount to an order-preserving logarithmic bucket about 0.1 percent wide."""
    return F.floor(F.log1p(amount) * _BANDS_PER_LOG_UNIT)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    weights: Sequence[str],
) -> DataFrame:
    """Add `<weight>_before` (exclusive running sum) and `<weight>_total` (group total) for each weight column.

    `keys` must be non-null, `order_col` unique within each group, and `bucket` non-decreasing in `order_col`.
    Rows are summed within their bucket, and only one subtotal per bucket is summed across the group.
    """
    bucketed = df.withColumn("_band", bucket)
    subtotals = bucketed.groupBy(*keys, "_band").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    running_window = Window.partitionBy(*keys).orderBy("_band")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *keys,
        "_band",
        *(
            (F.sum(weight).over(running_window) - F.col(weight)).alias(
                f"{weight}_before"
            )
            for weight in weights
        ),
        *(
            F.sum(weight).over(total_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(order_col)
    running_sums = {
        f"{w}_before": F.col(f"{w}_before") + F.sum(w).over(bucket_window) - F.col(w)
        for w in weights
    }
    return (
        bucketed.join(offsets, [*keys, "_band"]).withColumns(running_sums).drop("_band")
    )


def rank_amounts(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Return each group's distinct amounts with the counts `rows`, `rows_before` and `rows_total`."""
    counts = materialize(df.groupBy(*keys, amount_col).agg(F.count("*").alias("rows")))
    return add_running_totals(
        counts, keys, amount_col, amount_band(amount_col), ["rows"]
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `row_count` and one quantile column per entry in `probabilities`.

    The quantile for probability p is the amount at position p * (n - 1), linearly interpolated between rows.
    """

    def build_amount_sql(position: str) -> str:
        return f"max(IF({position} BETWEEN rows_before AND rows_before + rows - 1, {amount_col}, NULL))"

    def build_quantile_expr(probability: float) -> Column:
        position = f"{probability}D * (rows_total - 1)"
        low = build_amount_sql(f"floor({position})")
        high = build_amount_sql(f"ceil({position})")
        return F.expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")

    quantiles = (
        build_quantile_expr(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        rank_amounts(df, keys, amount_col)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("row_count"), *quantiles)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows per group, with the row number in `position`.

    For limits up to 1000, Spark applies the per-group limit in each map task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("position", position).where(F.col("position") <= count)
