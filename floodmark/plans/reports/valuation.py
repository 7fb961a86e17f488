"""Valuation of transactions and holdings in the home currency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodmark.datasets import EXPORT_DATE
from floodmark.functions.columns import coalesce_zero, present
from floodmark.functions.money import is_buy_or_sell, is_live, signed_amount, total
from floodmark.operators.keyed import join_dimension
from floodmark.operators.periods import cumulative_sum, fill_gaps
from floodmark.plans.reports.rates import daily_ohlc_rates, with_last_quote
from floodmark.sources.exports import Exports

HOME_CURRENCY = "QRN"
HOLDING_KEY = ("product_type", "currency")


def convert_to_home_currency(transactions: DataFrame) -> DataFrame:
    """Convert each transaction at its applicable rate. Rows with their own rate skip the as-of join."""
    columns = [
        "txn_id",
        "plan_id",
        "amount",
        "currency",
        "side",
        "txn_timestamp",
        "deleted_at",
    ]
    has_rate = coalesce_zero("rate") > 0
    is_home_currency = F.col("currency") == HOME_CURRENCY
    quoted_txns = transactions.where(has_rate).select(*columns, F.lit("own"), "rate")
    fallback_txns = with_last_quote(
        transactions.where(~has_rate).select(*columns), transactions
    ).select(
        *columns,
        F.when(present("donor"), "filled")
        .when(is_home_currency, "home")
        .otherwise("none"),
        F.coalesce("donor.rate", F.when(is_home_currency, 1)).cast("decimal(18,8)"),
    )
    txns_with_rates = quoted_txns.union(fallback_txns).toDF(
        *columns, "rate_source", "applied_rate"
    )
    return txns_with_rates.withColumn(
        "amount_qrn", (F.col("amount") * F.col("applied_rate")).cast("decimal(38,12)")
    )


def daily_holdings(
    transactions: DataFrame, plans: DataFrame, reporting_date: date
) -> DataFrame:
    """Compute balance, closing rate and value per product and currency for each day before ``reporting_date``."""
    last_day = reporting_date - timedelta(days=1)
    day_col = "holding_day"
    prior_txns = transactions.where(F.col("txn_timestamp") < F.lit(reporting_date))
    movements = prior_txns.where(
        is_live() & is_buy_or_sell() & present("amount", "currency")
    )
    balances = (
        join_dimension(movements, plans.select("plan_id", "product_type"), "plan_id")
        .groupBy(*HOLDING_KEY, F.to_date("txn_timestamp").alias(day_col))
        .agg(total(signed_amount()).alias("balance"))
        .withColumn("balance", cumulative_sum("balance", HOLDING_KEY, day_col))
    )
    closing_rates = daily_ohlc_rates(prior_txns).select(
        "currency", F.col("txn_day").alias(day_col), "close_rate"
    )
    holdings = join_dimension(
        fill_gaps(balances, HOLDING_KEY, day_col, "day", last_day).drop("is_gap"),
        fill_gaps(closing_rates, ["currency"], day_col, "day", last_day).drop("is_gap"),
        "currency",
        day_col,
    )
    previous = F.lag(F.struct("balance", "close_rate")).over(
        Window.partitionBy(*HOLDING_KEY).orderBy(day_col)
    )
    return holdings.withColumns(
        {
            "value_qrn": F.col("balance").cast("double") * F.col("close_rate"),
            "rate_gain_qrn": coalesce_zero(
                previous.balance.cast("double")
                * (F.col("close_rate") - previous.close_rate)
            ),
        }
    )


def value_in_home_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all transactions, including soft-deleted ones, to the home currency without rounding.

    ``rate_source`` identifies the applied rate: the transaction's rate (own), the latest quote for
    its currency as of its timestamp (filled), 1 for the home currency (home), or none.
    """
    return convert_to_home_currency(Exports(spark, data_dir).transactions())


def revalue_holdings(
    spark: SparkSession, data_dir: str, reporting_date: date = EXPORT_DATE
) -> DataFrame:
    """Revalue end-of-day holdings per product and currency at the latest closing rate.

    Returns one row per day from a holding's first movement. ``rate_gain_qrn`` is the FX gain or loss:
    the previous day's balance multiplied by the change in closing rate.
    """
    exports = Exports(spark, data_dir)
    return daily_holdings(exports.transactions(), exports.plans(), reporting_date)
