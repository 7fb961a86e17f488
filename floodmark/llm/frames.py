"""DataFrame helpers for tables whose rows are too large to shuffle efficiently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from floodmark.functions.columns import quoted
from floodmark.session import configure, shuffle_partitions
from floodmark.storage.layout import Layout
from floodmark.storage.scratch import scratch_path

# Defaults; values already set on the session take precedence.
CORPUS_SETTINGS = {
    # Python tasks allocate arrays many times the size of their input text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
    # Avoid shuffling a table that is bucketed by a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def apply_corpus_settings(df: DataFrame) -> DataFrame:
    """Apply the session settings that the corpus operators rely on, and return ``df`` unchanged."""
    spark = configure(df.sparkSession)
    for name, value in CORPUS_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return df


def ceil_div(total: int, size: int) -> int:
    return -(-total // size)


def hash_bucket(n_buckets: Column | int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic bucket id in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets))


def cluster_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition and sort by key so that a task can stream over many small, contiguous groups."""
    return df.repartition(
        shuffle_partitions(df.sparkSession), *key_cols
    ).sortWithinPartitions(*key_cols)


@dataclass(frozen=True)
class NumberedRows:
    """Rows materialized to scratch storage with a unique surrogate key, ``row``.

    The rows are bucketed by the id of the partition that wrote them, which requires no shuffle and
    is encoded in the key. Other DataFrames can therefore be joined without shuffling these rows.
    """

    rows: DataFrame
    count: int
    buckets: int

    def attach(self, other_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``other_df`` on ``row``, shuffling only ``other_df``."""
        return self._join(_with_partition_id(other_df), how)

    def gather(
        self, other_df: DataFrame, output_col: str, how: str = "left"
    ) -> DataFrame:
        """Collect each row's matches in ``other_df`` into ``output_col``, using one shuffle to group and join."""
        payload = F.struct(*(name for name in other_df.columns if name != "row"))
        partitioned_df = _with_partition_id(other_df).repartition(self.buckets, "part")
        return self._join(
            partitioned_df.groupBy("part", "row").agg(
                F.collect_list(payload).alias(output_col)
            ),
            how,
        )

    def _join(self, other_df: DataFrame, how: str) -> DataFrame:
        return self.rows.join(other_df.hint("shuffle_hash"), ["part", "row"], how).drop(
            "part"
        )


def _with_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.shiftright("row", _ROW_BITS))


def assign_row_ids(df: DataFrame, label: str) -> NumberedRows:
    """Materialize ``df`` with row ids assigned in the write task, so a retry cannot give a row two ids."""
    spark = apply_corpus_settings(df).sparkSession
    df = _with_partition_id(df.withColumn("row", F.monotonically_increasing_id()))
    n_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    layout = Layout(["part"], n_buckets)
    path = scratch_path(spark, label)
    observation = Observation()
    layout.write(df.observe(observation, F.count("*").alias("rows")), path)
    return NumberedRows(
        layout.read(spark, df.schema, path), observation.get["rows"], n_buckets
    )


def assign_document_row_ids(docs: DataFrame) -> NumberedRows:
    """Assign row ids, nesting every column except ``text`` in a ``record`` struct to avoid name collisions."""
    other_cols = [quoted(name) for name in docs.columns if name != "text"]
    return assign_row_ids(
        docs.select("text", F.struct(*other_cols).alias("record")), "documents"
    )


def document_columns(docs: DataFrame, text: Column) -> list[Column]:
    """Return expressions that restore the columns of ``docs``, in order, from ``record`` and ``text``."""
    return [
        (text if name == "text" else F.col("record")[name]).alias(name)
        for name in docs.columns
    ]


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after ``text`` has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
