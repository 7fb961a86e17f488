"""Export the fact table partitioned by month, with a manifest of partition paths and control totals."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.money import total
from floodmark.plans.marts.models import Models
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import scratch_path
from floodmark.storage.table import Table


class MonthlyExport:
    """A monthly export under ``path``. The manifest maps each month to its current directory.

    Publishing writes new directories and then commits the manifest. Readers therefore never see a
    partial partition, months with no remaining rows are dropped, and other months are untouched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifest = Table(spark, f"{self.path}/manifest")

    def manifest(self) -> DataFrame:
        return self._manifest.read()

    def publish(
        self, fact: DataFrame, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Overwrite the given month partitions (``YYYY-MM`` or ``unknown``), or all by default."""
        month = F.coalesce(F.date_format("txn_timestamp", "yyyy-MM"), F.lit("unknown"))
        export_df = fact.withColumn("txn_month", month)
        if months is not None:
            export_df = export_df.where(F.col("txn_month").isin(*months))
        version_path = f"{self.path}/edition-{uuid4().hex}"
        # Rebalance so that small partitions get one file while large ones are split across tasks.
        export_df.hint("rebalance", "txn_month").write.partitionBy("txn_month").parquet(
            version_path
        )

        written_df = self.spark.read.schema(export_df.schema).parquet(version_path)
        partition_path = F.concat(F.lit(f"{version_path}/txn_month="), "txn_month")
        manifest = control_totals(written_df).withColumn("folder", partition_path)
        if months is not None and self._manifest.exists():
            manifest = manifest.union(
                self.manifest().where(~F.col("txn_month").isin(*months))
            )
        return self._manifest.replace(manifest)


def control_totals(export_df: DataFrame) -> DataFrame:
    return export_df.groupBy("txn_month").agg(
        F.count("*").alias("row_count"),
        F.count("deleted_at").alias("deleted_count"),
        F.count_if(F.col("user_id").isNull()).alias("unowned_count"),
        total("amount", scale=2).alias("amount_total"),
        F.min("txn_timestamp").alias("first_txn_at"),
        F.max("txn_timestamp").alias("last_txn_at"),
    )


def export_fact_by_month(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the fact table in monthly partitions for downstream consumers.

    Returns the manifest: each month's counts, control total and timestamp range, computed from
    the written files. Rows with a null timestamp go to the ``unknown`` partition.
    """
    fact = Models(Exports(spark, data_dir)).fact
    export = MonthlyExport(spark, export_dir or scratch_path(spark, "export"))
    return export.publish(fact).drop("folder")
