"""Compute exact statistics for every column of a table in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions.columns import coalesce_zero, quoted
from floodmark.session import create_local_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, distinct, top-value and blank counts and maximum length.

    Rows are unpivoted into one struct per column and partially aggregated by value before the
    shuffle. Each struct has a field for every data type in the table, to avoid casting to string.
    """
    dtypes = list(dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)]))
    value_cols = [f"slot_{index}" for index in range(len(dtypes))]

    def build_column_struct(index: int, name: str, dtype: str) -> Column:
        values = [
            F.col(quoted(name)) if slot_type == dtype else F.lit(None).cast(slot_type)
            for slot_type in dtypes
        ]
        value_fields = [
            value.alias(value_col)
            for value, value_col in zip(values, value_cols, strict=True)
        ]
        is_null = F.col(quoted(name)).isNull().alias("is_null")
        return F.struct(F.lit(index).alias("column_no"), is_null, *value_fields)

    column_structs = [
        build_column_struct(index, *column) for index, column in enumerate(df.dtypes)
    ]
    count = F.col("count")
    string_value = F.col(value_cols[0])
    is_null = F.col("is_null")
    statistics = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("column_no", "is_null", *value_cols)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(~is_null, count)).alias("top_count"),
            F.sum(F.when(F.trim(string_value) == "", count)).alias("blank_count"),
            F.max(F.length(string_value)).alias("max_length"),
        )
    )
    column_metadata = [
        (index, name, dtype == "string")
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    columns = create_local_dataframe(
        df.sparkSession, column_metadata, "column_no int, name string, is_text boolean"
    )
    common_metrics = ["row_count", "null_count", "distinct_count", "top_count"]
    string_metrics = ["blank_count", "max_length"]
    return columns.join(statistics, "column_no", "left").select(
        F.col("name").alias("column_name"),
        *(coalesce_zero(name).alias(name) for name in common_metrics),
        *(
            F.when(F.col("is_text"), coalesce_zero(name)).alias(name)
            for name in string_metrics
        ),
    )
