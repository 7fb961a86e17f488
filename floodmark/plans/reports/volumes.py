"""Transaction volume reports by day, currency, product and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.money import (
    bought,
    difference,
    is_buy_or_sell,
    is_live,
    sold,
    total,
)
from floodmark.operators.keyed import join_dimension
from floodmark.plans.marts.models import Models
from floodmark.sources.exports import Exports


def daily_volume(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(is_live())
        .groupBy(F.to_date("txn_timestamp").alias("txn_day"), "currency")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct("plan_id").alias("plan_count"),
            bought(),
            sold(),
            difference(bought(), sold()).alias("net_amount"),
            (F.count("*") - F.count_if(is_buy_or_sell())).alias("other_side_count"),
        )
    )


def volume_with_subtotals(models: Models) -> DataFrame:
    """Compute volume and customer counts for four grouping sets, pre-aggregating per plan before joining."""
    plan_totals = (
        models.transactions.where(is_live())
        .groupBy("plan_id", "currency")
        .agg(F.count("*").alias("txn_count"), bought(scale=2), sold(scale=2))
    )
    plans = models.plans.select(
        "plan_id", "product_type", F.col("customer_uid").alias("uid")
    )
    enriched = join_dimension(
        join_dimension(plan_totals, plans, "plan_id"),
        models.customers.select("uid", "state"),
        "uid",
    )

    dimensions = ["currency", "product_type", "state"]
    grouping_sets = [
        ["currency"],
        ["currency", "product_type"],
        ["currency", "state"],
        dimensions,
    ]
    level_name = F.concat_ws(
        "_",
        F.lit("currency"),
        F.when(F.grouping("product_type") == 0, "product"),
        F.when(F.grouping("state") == 0, "state"),
    )
    return (
        enriched.groupingSets(grouping_sets, *dimensions)
        .agg(
            level_name.alias("grouped_by"),
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("uid").alias("customer_count"),
            total("bought", scale=2).alias("bought"),
            total("sold", scale=2).alias("sold"),
        )
        .select(
            "grouped_by", *dimensions, "txn_count", "customer_count", "bought", "sold"
        )
    )


def daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily inflow and outflow per currency, and the number of plans with transactions.

    Soft-deleted transactions are excluded. Transactions that are neither buys nor sells are counted
    in ``other_side_count`` and excluded from the amount totals.
    """
    return daily_volume(Exports(spark, data_dir).transactions())


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per currency, broken down by product, by the owner's state, and by both.

    ``grouped_by`` identifies the aggregation level, distinguishing a subtotal from a group whose
    product or state is null. Distinct customer counts are exact at each level.
    """
    return volume_with_subtotals(Models(Exports(spark, data_dir)))
