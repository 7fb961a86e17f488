"""Read change feeds as streams, write them to a sink, and replay stored feeds."""

from collections.abc import Mapping
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floodmark.functions.columns import coalesce_zero
from floodmark.session import cached, run_in_parallel
from floodmark.sources.exports import SCHEMAS, Exports
from floodmark.storage.files import Folder
from floodmark.storage.scratch import scratch_path


class Sink(Protocol):
    """The target of a streaming job. A batch's ``feed`` column identifies each event's source feed."""

    feeds: tuple[str, ...]

    def apply(self, batch: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds so that a sink has a single writer. Missing columns are filled with nulls."""
    merged_df, *remaining_dfs = (
        df.withColumn("feed", F.lit(name)) for name, df in feeds.items()
    )
    for feed_df in remaining_dfs:
        merged_df = merged_df.unionByName(feed_df, allowMissingColumns=True)
    return merged_df


def filter_by_feed(batch: DataFrame, feed: str) -> DataFrame:
    return batch.where(F.col("feed") == feed).drop("feed")


def read_landing_stream(
    spark: SparkSession, landing_dir: str, *feeds: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<feed>`` and its subfolders.

    ``batch_bytes`` sets a soft limit per feed on micro-batch size, deferring any backlog to later batches.
    """
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}

    def read_feed(feed: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[feed]).options(**rate_limit_options)
        return reader.parquet(f"{landing_dir}/{feed}", recursiveFileLookup=True)

    return merge_feeds({feed: read_feed(feed) for feed in feeds})


def start_stream(
    stream: DataFrame, sink: Sink, checkpoint_dir: str, **trigger_options: Any
) -> StreamingQuery:
    """Start writing ``stream`` to ``sink``, resuming from the checkpoint. The default trigger is ``availableNow``."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            sink.apply(batch)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger_options or {"availableNow": True}))
        .start()
    )


def replay(exports: Exports, sink: Sink, num_deliveries: int = 3) -> DataFrame:
    """Replay exported feeds into a sink and return its contents.

    The feeds land in several deliveries, in row order. The stream stops after each delivery and
    resumes from its checkpoint, simulating a periodically scheduled job.
    """
    replay_dir = Folder(exports.spark, scratch_path(exports.spark, "replay"))

    def prepare_feed(feed: str) -> None:
        _split_into_deliveries(
            exports.table(feed), num_deliveries, replay_dir / f"pending/{feed}"
        )
        replay_dir.make(f"landed/{feed}")

    run_in_parallel(
        exports.spark, *(partial(prepare_feed, feed) for feed in sink.feeds)
    )
    stream = read_landing_stream(exports.spark, replay_dir / "landed", *sink.feeds)
    for delivery_index in range(num_deliveries):
        for partition_path in (
            f"{feed}/delivery={delivery_index}" for feed in sink.feeds
        ):
            if replay_dir.has(f"pending/{partition_path}"):
                replay_dir.rename(
                    f"pending/{partition_path}", f"landed/{partition_path}"
                )
        start_stream(stream, sink, replay_dir / "progress").awaitTermination()
    return sink.read()


def _split_into_deliveries(feed_df: DataFrame, num_deliveries: int, path: str) -> None:
    """Write one partition per delivery, each with the next contiguous range of rows from every source file."""
    row_index = F.col("_metadata.row_index")
    max_file_rows = (
        feed_df.select(row_index).agg(coalesce_zero(F.max("row_index")) + 1).first()[0]
    )
    deliveries_df = feed_df.withColumn(
        "delivery", F.floor(row_index * num_deliveries / max_file_rows)
    )
    deliveries_df.write.partitionBy("delivery").parquet(path)
