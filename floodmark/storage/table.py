"""A Parquet table with atomic overwrites and upserts.

Spark writes rows to a new folder under ``data``. They become visible only once a numbered commit file
under ``commits`` references that folder, so a failed write has no effect and readers are isolated from writes.
Upserts are merge-on-read: only the batch is written, and reads merge it with the base snapshot using
an anti-join. Only ``compact`` rewrites existing data. A table supports one writer at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floodmark.functions.columns import quoted
from floodmark.operators.keyed import MAX_BROADCAST_ROWS, semi_join
from floodmark.session import as_struct, create_local_dataframe
from floodmark.storage.files import Folder, new_path
from floodmark.storage.layout import Layout
from floodmark.storage.scratch import WriteResult, write_new

# Session config key for the bucket count of new tables. Append ".<table>" to override it for one table.
BUCKETS_SETTING = "spark.floodmark.buckets"

# Width of the zero-padded version prefix in commit file and data folder names.
_DIGITS = 10


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its base snapshot, later batches, and which were conditional upserts."""

    version: int
    action: str
    schema: dict
    key: Sequence[str]
    buckets: int
    base: str | None = None
    batches: Sequence[str] = ()
    offered: Sequence[int] = ()
    order: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    batch_rows: int = 0

    @property
    def folders(self) -> list[str]:
        return [self.base, *self.batches] if self.base else []

    def query(self, with_base: bool = True) -> str:
        """Build the merge-on-read SQL template over ``{base}`` and ``{batches}``. Batches need a ``_file`` column.

        Each key resolves to its latest upsert, or else its base row, unless a later conditional upsert
        (``Table.offer``) is greater by ``order``. Above the broadcast row limit, a sort-merge join is
        forced regardless of the batches' file size.
        """
        column_names = _quote_for_template(StructType.fromJson(self.schema).names)
        key_columns = _quote_for_template(self.key)
        columns_sql = ", ".join(column_names)
        key_sql = ", ".join(key_columns)
        order_columns = _quote_for_template(self.order)
        if not self.batches:
            return f"SELECT {columns_sql} FROM {{base}}"
        join_condition = " AND ".join(
            f"one.{name} {'<=>' if len(key_columns) > 1 else '='} other.{name}"
            for name in key_columns
        )
        hint = "/*+ MERGE(other) */ " if self.batch_rows > MAX_BROADCAST_ROWS else ""
        batch_version = f"bigint(substr(substring_index(_file, '/', -2), 1, {_DIGITS}))"
        candidates_sql = (
            f"SELECT {columns_sql}, {batch_version} AS _batch FROM {{batches}}"
        )
        order_by = "_batch DESC"
        if self.offered:
            base_projection = ", ".join(
                name if name in key_columns + order_columns else "NULL"
                for name in column_names
            )
            matched_base_sql = f"SELECT {hint}{base_projection}, 0 FROM {{base}} one LEFT SEMI JOIN {{batches}} other ON {join_condition}"
            candidates_sql += f" UNION ALL {matched_base_sql}"
            last_upsert_version = f"max(if(_batch IN ({', '.join(map(str, self.offered))}), 0, _batch)) OVER (PARTITION BY {key_sql})"
            candidates_sql = f"SELECT * FROM (SELECT *, {last_upsert_version} AS _upserted FROM ({candidates_sql})) WHERE _batch >= _upserted"
            order_by = ", ".join(
                [*(f"{name} DESC" for name in order_columns), "_batch"]
            )
        latest_sql = appended_sql = f"SELECT {columns_sql} FROM {{batches}}"
        if self.offered or len(self.batches) > 1:
            ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {key_sql} ORDER BY {order_by}) AS _rank FROM ({candidates_sql})"
            latest_sql = f"SELECT {columns_sql} FROM ({ranked_sql}) WHERE _rank = 1 AND _batch > 0"
        replacements_sql = latest_sql if self.offered else appended_sql
        unchanged_sql = f"SELECT {hint}{columns_sql} FROM {{base}} one LEFT ANTI JOIN ({replacements_sql}) other ON {join_condition}"
        return f"{unchanged_sql} UNION ALL {latest_sql}" if with_base else latest_sql


class Table:
    """A versioned table stored at ``path``. Its ``key`` and bucket count are set at creation."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        on_commit: Callable[["Table"], None] = lambda table: None,
    ):
        self.spark = spark
        self.key = list(key)
        self.name = path.rpartition("/")[2]
        self._folder = Folder(spark, path)
        self._on_commit = on_commit

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table does not exist."""
        latest_version, step = 0, 1
        while step:
            if self._folder.has(_commit_file(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def exists(self) -> bool:
        return self._folder.has(_commit_file(1))

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit metadata for ``version``, defaulting to the latest."""
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"There is no table at {self._folder.path}")
        metadata = json.loads(self._folder.read_text(_commit_file(version)))
        # Legacy commit files list conditional upsert batches separately, under "offers".
        if legacy_batches := metadata.pop("offers", None):
            metadata |= {
                "batches": metadata["batches"] + legacy_batches,
                "offered": [int(name[:_DIGITS]) for name in legacy_batches],
            }
        return Commit(**metadata)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version``, defaulting to the latest. Later commits do not affect it."""
        commit = self.commit(version)
        if commit.base is None:
            return self._scan(commit)
        schema = StructType.fromJson(commit.schema)
        layout = Layout(commit.key, commit.buckets)
        base_df = layout.read(self.spark, schema, self.path_of(commit.base))
        return self._resolve(commit, base_df) if commit.batches else base_df

    def replaced_since(self, version: int) -> bool:
        return any(
            commit.action == "replace" for commit in self._commits_since(version)
        )

    def upserted_since(self, version: int) -> DataFrame:
        """Return the current row for each key written by ``upsert`` or ``offer`` after ``version``."""
        commits = self._commits_since(version)
        actions = {commit.action for commit in commits}
        if "replace" in actions:
            raise ValueError(
                f"{self._folder.path} was replaced whole after version {version}"
            )
        last_commit = self.commit()
        folder_names = [
            commit.folders[-1]
            for commit in commits
            if commit.action in ("upsert", "offer")
        ]
        if "offer" in actions:
            return semi_join(
                self.read(), self._scan(last_commit, *folder_names), last_commit.key
            )
        return (
            self._resolve(replace(last_commit, batches=folder_names, offered=[]))
            if folder_names
            else self._scan(last_commit)
        )

    def create_if_missing(self, schema: StructType | str) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if is_missing := not self.exists():
            self._publish(
                Commit(
                    1, "create", as_struct(schema).jsonValue(), **asdict(self._layout())
                )
            )
        return is_missing

    def fill_if_missing(self, rows: DataFrame, **notes: Any) -> None:
        if not self.exists():
            self.replace(rows, **notes)

    def stage(self, rows: DataFrame, **measures: Column) -> WriteResult:
        """Write rows that stay invisible to readers until committed by ``replace``, ``upsert`` or ``offer``."""
        is_first_write = not (self.exists() and self.commit().base)
        return self._write(
            rows,
            self._layout() if is_first_write else Layout(),
            self.version() + 1,
            **measures,
        )

    def replace(self, rows: DataFrame | WriteResult, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` using the table's layout, and return the stored rows."""
        layout = self._layout()
        version = self.version() + 1
        if isinstance(rows, WriteResult) and rows.layout != layout:
            rows = rows.rows
        staged = (
            rows
            if isinstance(rows, WriteResult)
            else self._write(rows, layout, version)
        )
        commit = Commit(
            version,
            "replace",
            staged.rows.schema.jsonValue(),
            **asdict(layout),
            notes=notes,
        )
        self._publish(_with_new_base(commit, staged))
        return staged.rows

    def upsert(self, rows: DataFrame | WriteResult, **notes: Any) -> None:
        """Upsert ``rows``, which must be unique by key. Columns not in the table schema are ignored."""
        staged = rows if isinstance(rows, WriteResult) else self.stage(rows)
        self.create_if_missing(staged.rows.schema)
        self._append(self.commit(), staged, action="upsert", notes=notes)

    def offer(self, staged: WriteResult, order_by: Sequence[str]) -> None:
        """Conditionally upsert rows whose ``order_by`` values are greater than those of the stored row.

        The comparison happens at read time, so the write does not scan the table.
        """
        last_commit = self.commit()
        if last_commit.offered and list(order_by) != last_commit.order:
            raise ValueError(
                f"{self._folder.path} has offers by {last_commit.order}; compact it before changing the order"
            )
        self._append(
            last_commit,
            staged,
            action="offer",
            offered=[*last_commit.offered, last_commit.version + 1],
            order=order_by,
            notes={},
        )

    def compact(self, num_buckets: int | None = None) -> None:
        """Rewrite the table as one base snapshot so reads need no join. Pass ``num_buckets`` to rebucket it."""
        last_commit = self.commit()
        layout = Layout(
            last_commit.key, last_commit.buckets if num_buckets is None else num_buckets
        )
        if len(last_commit.folders) > 1 or layout.buckets != last_commit.buckets:
            commit = replace(
                last_commit,
                version=last_commit.version + 1,
                action="compact",
                buckets=layout.buckets,
            )
            self._publish(
                _with_new_base(commit, self._write(self.read(), layout, commit.version))
            )

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and failed writes, as candidates for a retention job."""
        active_folders = self.commit().folders
        return [
            self.path_of(name)
            for name in self._folder.subfolders("data")
            if name not in active_folders
        ]

    def path_of(self, folder_name: str) -> str:
        return self._folder / f"data/{folder_name}"

    def _commits_since(self, version: int) -> list[Commit]:
        return [
            self.commit(commit_version)
            for commit_version in range(version + 1, self.version() + 1)
        ]

    def _layout(self) -> Layout:
        if self.exists():
            last_commit = self.commit()
            return Layout(last_commit.key, last_commit.buckets)
        num_buckets = self.spark.conf.get(
            f"{BUCKETS_SETTING}.{self.name}", self.spark.conf.get(BUCKETS_SETTING, "0")
        )
        # Composite keys use null-safe joins, which do not benefit from bucketing.
        return Layout(self.key, int(num_buckets) if len(self.key) == 1 else 0)

    def _write(
        self, rows: DataFrame, layout: Layout, version: int, /, **measures: Column
    ) -> WriteResult:
        return write_new(
            rows,
            new_path(self._folder / "data", f"{version:0{_DIGITS}d}"),
            layout,
            **measures,
        )

    def _scan(self, commit: Commit, *folder_names: str) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folder_names:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.path_of, folder_names))

    def _resolve(self, commit: Commit, base_df: DataFrame | None = None) -> DataFrame:
        """Deduplicate the batches by key and merge them with ``base_df``, if given.

        Each row's commit version is parsed from its file's folder name.
        """
        batches_df = self._scan(commit, *commit.batches).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        return self.spark.sql(
            commit.query(with_base=base_df is not None),
            base=base_df,
            batches=batches_df,
        )

    def _append(
        self, last_commit: Commit, staged: WriteResult, **overrides: Any
    ) -> None:
        if not staged.count:
            return
        batches = [*last_commit.batches, _folder_name(staged)]
        batch_rows = last_commit.batch_rows + staged.count
        commit = replace(
            last_commit,
            version=last_commit.version + 1,
            batches=batches,
            batch_rows=batch_rows,
            **overrides,
        )
        if last_commit.base and int(_folder_name(staged)[:_DIGITS]) != commit.version:
            raise ValueError(
                f"{self._folder.path} has changed since the batch was staged"
            )
        self._publish(commit if last_commit.base else _with_new_base(commit, staged))

    def _publish(self, commit: Commit) -> None:
        self._folder.publish_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._on_commit(self)


def _with_new_base(commit: Commit, staged: WriteResult) -> Commit:
    return replace(
        commit,
        base=_folder_name(staged) if staged.count else None,
        batches=[],
        offered=[],
        batch_rows=0,
    )


def _commit_file(version: int) -> str:
    return f"commits/{version:0{_DIGITS}d}.json"


def _folder_name(staged: WriteResult) -> str:
    return staged.path.rpartition("/")[2]


def _quote_for_template(column_names: Sequence[str]) -> list[str]:
    return [quoted(name).replace("{", "{{").replace("}", "}}") for name in column_names]
