"""General helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def present(*names: str) -> Column:
    """Check that all of the named columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in names)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def code(name: str) -> Column:
    """Normalize a manually entered code, such as a side or status, by trimming and lowercasing it."""
    return F.lower(F.trim(name))


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse a
    payload multiple times. A single-row generator acts as an optimization barrier that prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending each one's label as the column ``label_col``."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
