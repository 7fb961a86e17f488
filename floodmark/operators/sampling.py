"""Deterministic stratified sampling with exact sample sizes, reproducible from the keys alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmark.operators.keyed import join_dimension
from floodmark.storage.scratch import materialize

# Each stratum is split into 16 ** BUCKET_DIGITS buckets by hash prefix.
BUCKET_DIGITS = 3


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], key: str, one_in: int
) -> DataFrame:
    """Select the ceil(n / ``one_in``) rows with the lowest SHA-256 of ``key`` per stratum of n rows.

    To avoid sorting whole strata, bucket counts determine which buckets contain the sample and
    each bucket's row offset. Only rows in those buckets are then ranked, within each bucket.
    """
    hashed = df.withColumn("_digest", F.sha2(key, 256))
    hashed = hashed.withColumn("_bucket", F.substring("_digest", 1, BUCKET_DIGITS))

    is_within_quota = F.col("_before") * one_in < F.col("stratum_size")
    stratum_window = Window.partitionBy(*strata_cols)
    buckets = hashed.groupBy(*strata_cols, "_bucket").count()
    buckets = buckets.select(
        *strata_cols,
        "_bucket",
        F.sum("count").over(stratum_window).alias("stratum_size"),
        (F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count")).alias(
            "_before"
        ),
    )
    # Materialize the buckets so that Spark knows their size and can broadcast them if small enough.
    selected_buckets = materialize(
        buckets.where(is_within_quota), "sample-buckets"
    ).rows

    rank = F.row_number().over(
        Window.partitionBy(*strata_cols, "_bucket").orderBy("_digest")
    )
    return (
        join_dimension(
            hashed,
            selected_buckets,
            *strata_cols,
            "_bucket",
            how="inner",
            match_nulls=True,
        )
        .withColumn("_before", F.col("_before") + rank - 1)
        .where(is_within_quota)
        .select(*df.columns, "stratum_size")
    )
