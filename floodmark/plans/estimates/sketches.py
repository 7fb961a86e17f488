"""Single-pass, bounded-memory estimates of distinct customers, percentiles and heavy-hitter plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.columns import union_with_label, coalesce_zero, present
from floodmark.functions.money import is_live
from floodmark.functions.times import truncate_to_month
from floodmark.plans.reports.customers import with_customer
from floodmark.sources.exports import Exports
from floodmark.storage.warehouse import Warehouse

# 2 ** 15 HyperLogLog registers: at most 32 KB per day, with a standard error of 0.6%.
HLL_LOG_REGISTERS = 15
# KLL sketch size that keeps the rank error near 0.02%.
KLL_SIZE = 16_384
# Frequent-items sketch size; the count error is less than 3.5 / PLAN_COUNTERS of the total row count.
PLAN_COUNTERS = 10_000

_UNITS_PER_AMOUNT = 10_000


def daily_customer_sketches(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each day's transaction count and a mergeable HyperLogLog sketch of its customers."""
    customer_txns = with_customer(
        transactions.where(is_live() & present("txn_timestamp")), plans
    )
    # Hash the IDs first, because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_uid"), HLL_LOG_REGISTERS)
    return customer_txns.groupBy(F.to_date("txn_timestamp").alias("day")).agg(
        F.count("*").alias("txn_count"), customer_sketch.alias("customers")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into transaction and distinct customer counts by day, month and overall."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    metrics = coalesce_zero(F.sum("txn_count")).alias("txn_count"), estimate.alias(
        "customer_estimate"
    )
    rollups = {
        "day": sketches.groupBy(F.col("day").alias("period_start")).agg(*metrics),
        "month": sketches.groupBy(truncate_to_month("day").alias("period_start")).agg(
            *metrics
        ),
        "all": sketches.agg(F.lit(None).cast("date").alias("period_start"), *metrics),
    }
    return union_with_label("grain", rollups)


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per currency, excluding soft-deleted transactions.

    Amounts are sketched as integer ten-thousandths, so every estimate is an observed amount.
    Doubles would lose precision on large amounts.
    """
    scaled_amount = (F.col("amount") * _UNITS_PER_AMOUNT).cast("bigint")
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    amount = (F.col("units").cast("decimal(18,0)") / _UNITS_PER_AMOUNT).cast(
        "decimal(18,4)"
    )
    return (
        transactions.where(is_live() & present("amount"))
        .groupBy("currency")
        .agg(
            F.count("*").alias("txn_count"),
            F.kll_sketch_agg_bigint(scaled_amount, KLL_SIZE).alias("sketch"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), quantiles)).alias(
                "pct", "units"
            ),
        )
        .select("currency", "pct", "txn_count", amount.alias("amount_estimate"))
    )


def find_hot_plans(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find plans that account for at least ``min_share`` of the transactions with a plan ID.

    The threshold is 25% below ``min_share`` to avoid false negatives caused by estimation error.
    """
    threshold = 0.75 * min_share
    top_plans = F.call_function(
        "approx_top_k", "plan_id", F.lit(int(2 / threshold)), F.lit(PLAN_COUNTERS)
    )
    return (
        transactions.where(present("plan_id"))
        .agg(top_plans.alias("leaders"), F.count("*").alias("total_count"))
        .select(F.inline("leaders").alias("plan_id", "txn_estimate"), "total_count")
        .where(F.col("txn_estimate") >= threshold * F.col("total_count"))
    )


def approx_active_savers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct transacting customers per day, per month and overall.

    Stores one HyperLogLog sketch per day. Longer periods merge the daily sketches instead of
    rescanning the transactions.
    """
    exports = Exports(spark, data_dir)
    sketches = daily_customer_sketches(exports.transactions(), exports.plans())
    table = Warehouse(spark, warehouse_dir).table("daily_customer_sketches")
    return estimate_active_customers(table.replace(sketches))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 90th and 99th percentiles of transaction amounts per currency.

    Soft-deleted transactions are excluded. The rank error of each estimate is well below 0.1%.
    """
    return estimate_amount_quantiles(Exports(spark, data_dir).transactions())


def approx_hot_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify plans that cause data skew: those with at least 0.5% of all transactions.

    Counts are approximate, so plans slightly below the threshold may also be returned.
    """
    return find_hot_plans(Exports(spark, data_dir).transactions())
