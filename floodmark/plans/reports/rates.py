"""Exchange rate reports derived from the rates quoted on transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.columns import coalesce_zero, present
from floodmark.functions.money import is_live
from floodmark.functions.times import micros_between
from floodmark.operators.ordered import as_of_join
from floodmark.sources.exports import Exports


def filter_valid_quotes(transactions: DataFrame) -> DataFrame:
    return transactions.where(
        is_live() & (F.col("rate") > 0) & present("currency", "txn_timestamp")
    )


def daily_ohlc_rates(transactions: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and amount-weighted mean rate per currency and day."""
    sort_key = F.struct("txn_timestamp", "txn_id")
    weight = F.abs("amount").cast("double")
    ohlc = (
        filter_valid_quotes(transactions)
        .groupBy("currency", F.to_date("txn_timestamp").alias("txn_day"))
        .agg(
            F.count("*").alias("quote_count"),
            F.min_by("rate", sort_key).alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max_by("rate", sort_key).alias("close_rate"),
            F.try_divide(F.sum(weight * F.col("rate")), F.sum(weight)).alias(
                "weighted_rate"
            ),
        )
    )
    # Clamp to [low, high]: floating-point error can push the mean of equal rates out of range.
    clamped_rate = F.least(F.greatest("weighted_rate", "low_rate"), "high_rate")
    return ohlc.withColumn(
        "weighted_rate", F.when(present("weighted_rate"), clamped_rate)
    )


def with_last_quote(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``donor``: the latest quote for each row's currency as of its timestamp, or null."""
    quotes = filter_valid_quotes(transactions).select(
        "txn_id", "currency", "txn_timestamp", "rate"
    )
    return as_of_join(
        df,
        quotes,
        on="currency",
        time="txn_timestamp",
        tie_break="txn_id",
        into="donor",
    )


def forward_fill_rates(transactions: DataFrame) -> DataFrame:
    """Return live transactions without a positive rate, forward-filled from their currency's last quote."""
    columns = ["txn_id", "currency", "txn_timestamp"]
    missing_rate_txns = transactions.where(
        is_live() & (coalesce_zero("rate") <= 0)
    ).select(*columns)
    return with_last_quote(missing_rate_txns, transactions).select(
        *columns,
        F.col("donor.rate").alias("filled_rate"),
        F.col("donor.txn_id").alias("donor_txn_id"),
        micros_between("donor.txn_timestamp", "txn_timestamp").alias("age_micros"),
    )


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily exchange rates for each currency from transactions.

    Only live transactions with a positive rate are included. The weighted rate uses absolute amounts
    as weights, and is null on days when they are all zero or null.
    """
    return daily_ohlc_rates(Exports(spark, data_dir).transactions())


def fill_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a rate for live transactions whose rate is null, zero or negative.

    Uses the latest positive rate in the same currency as of the transaction time, across all plans.
    The quote's source transaction and age are included so that stale rates can be rejected.
    """
    return forward_fill_rates(Exports(spark, data_dir).transactions())
