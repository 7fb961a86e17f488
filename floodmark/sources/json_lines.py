"""Read JSON Lines files as text so that malformed records reach validation unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_lines(spark: SparkSession, path: str, column: str = "doc") -> DataFrame:
    """Read the files at ``path`` into one row per line: ``line_id``, ``file_name`` and the raw text.

    ``line_id`` sorts by file path and then by line position, regardless of how the files are split
    across tasks. It is a struct because numbering lines across splits would require an extra pass
    over the data.
    """
    line_id = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
    return spark.read.text(path, lineSep="\n").select(
        line_id.alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias(column),
    )
