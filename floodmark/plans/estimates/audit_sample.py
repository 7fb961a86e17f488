"""Transaction sampling for audits."""

from pyspark.sql import DataFrame, SparkSession

from floodmark.functions.times import truncate_to_month
from floodmark.operators.sampling import stratified_sample
from floodmark.sources.exports import Exports


def sample_transactions_for_audit(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Sample one in every ``one_in`` transactions for audit, stratified by month and currency.

    Selection uses the SHA-256 of the transaction ID, so it is reproducible and cannot be manipulated.
    Soft-deleted rows are included, and every stratum contributes at least one row.
    """
    month = truncate_to_month("txn_timestamp").alias("month_start")
    transactions = Exports(spark, data_dir).transactions()
    population = transactions.select("txn_id", "plan_id", "amount", month, "currency")
    return stratified_sample(population, ["month_start", "currency"], "txn_id", one_in)
