"""Exact monetary aggregations and transaction predicates shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodmark.functions.columns import code, coalesce_zero, present


def total(amount: Column | str, scale: int = 4) -> Column:
    """Sum amounts as an exact decimal, ignoring nulls. Returns 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount)).cast(f"decimal(38,{scale})")


def difference(left: Column | str, right: Column | str, scale: int = 4) -> Column:
    """Subtract ``right`` from ``left``, treating nulls as 0."""
    return (coalesce_zero(left) - coalesce_zero(right)).cast(f"decimal(38,{scale})")


def is_live() -> Column:
    """Match rows that are not soft-deleted."""
    return F.col("deleted_at").isNull()


def is_buy() -> Column:
    return code("side") == "buy"


def is_sell() -> Column:
    return code("side") == "sell"


def is_buy_or_sell() -> Column:
    return code("side").isin("buy", "sell")


def is_balance_movement() -> Column:
    """Match transactions that affect a balance: non-deleted buys and sells with a plan ID and an amount."""
    return is_live() & present("plan_id", "amount") & is_buy_or_sell()


def is_deposit() -> Column:
    """Match non-deleted buys with a positive amount and a transaction timestamp."""
    return is_live() & is_buy() & (F.col("amount") > 0) & present("txn_timestamp")


def signed_amount() -> Column:
    """Return the change to the plan's balance: the amount for buys, and its negation otherwise."""
    return F.when(is_buy(), F.col("amount")).otherwise(-F.col("amount"))


def bought(scale: int = 4) -> Column:
    return total(F.when(is_buy(), F.col("amount")), scale).alias("bought")


def sold(scale: int = 4) -> Column:
    return total(F.when(is_sell(), F.col("amount")), scale).alias("sold")
