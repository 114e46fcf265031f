"""Base classes and helpers for streaming jobs: file ingestion, checkpoints and full-table replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil, sqrt
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coverlake import schemas
from coverlake.operators.changes import CHANGE_TYPE_COLUMN, UPDATED, with_change_type
from coverlake.plans.book import Book
from coverlake.session import SHUFFLE_PARTITIONS, run_concurrently, shuffle_partitions
from coverlake.sources.folders import Folder
from coverlake.sources.scratch import shared_folder
from coverlake.sources.tables import Table, Warehouse

# State store defaults. Values set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files over a week older than the newest, which could skip late arrivals.
MAX_FILE_AGE = "36500d"

# Spark never coalesces state partitions, and even empty ones add overhead to every micro-batch.
MIN_BYTES_PER_PARTITION = 500_000

_START_LOCK = Lock()


class StreamJob(ABC):
    """Reads ``feeds`` from ``<inbox>/<feed>/`` and stores its tables and checkpoint in a warehouse.

    Restarting the job with the same warehouse resumes from the checkpoint.
    """

    name: str
    feeds: tuple[str, ...]

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.checkpoint = warehouse.folder / "_checkpoints" / self.name

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink from one stream of staged rows per feed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, inbox: str, max_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query. ``trigger`` takes Spark's trigger options, such as ``availableNow=True``.

        A new job's state uses the session's shuffle partition count, capped at ``max_partitions``.
        """
        streams = [
            self.spark.readStream.schema(schemas.STAGING[feed])
            .option("recursiveFileLookup", True)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet((Folder(self.spark, inbox) / feed).path)
            for feed in self.feeds
        ]
        writer = self.writer(*streams).option(
            "checkpointLocation", self.checkpoint.path
        )
        with _with_state_config(self.spark, max_partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()


class AggregateJob(StreamJob):
    """Maintains a streaming aggregate in a keyed table. Each batch upserts its updated groups."""

    keys: tuple[str, ...]

    @abstractmethod
    def aggregate(self, staged_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per combination of ``keys``."""

    def inspect(
        self, updated_df: DataFrame, read_previous: Callable[[], DataFrame]
    ) -> None:
        """Post-write hook, given the batch's updated groups and a reader for the prior version."""

    def writer(self, staged_df: DataFrame) -> DataStreamWriter:
        aggregated_df = self.aggregate(staged_df)
        table = self.warehouse.table(self.name, self.keys).create(aggregated_df.schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            updated_df = write_batch(table, batch_df, batch_id)
            self.inspect(updated_df, lambda: table.read(before=batch_label(batch_id)))

        return aggregated_df.writeStream.outputMode("update").foreachBatch(
            process_batch
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(self.name)


def deduplicate_stream(stream_df: DataFrame, state_ttl: str | None = None) -> DataFrame:
    """Drop duplicate rows, keeping state for ``state_ttl`` after arrival, or indefinitely if unset."""
    if not state_ttl:
        return stream_df.dropDuplicates()
    # Watermark on processing time so that no row is ever dropped as late.
    timestamped_df = stream_df.withColumn("_arrived_at", current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_arrived_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(stream_df.columns).drop(
        "_arrived_at"
    )


def batch_label(batch_id: int) -> str:
    """Return the commit label that makes a micro-batch's writes idempotent."""
    return f"batch-{batch_id}"


def write_batch(table: Table, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Idempotently append a batch, or merge it if the table has keys, and return the written rows."""
    label = batch_label(batch_id)
    if table.has(label):
        # Spark only updates the state store when the batch is evaluated.
        batch_df.write.format("noop").mode("overwrite").save()
    elif table.keys:
        table.patch(
            (
                batch_df
                if CHANGE_TYPE_COLUMN in batch_df.columns
                else with_change_type(batch_df, UPDATED)
            ),
            label,
        )
    else:
        table.append(batch_df, label)
    return table.written_by(label).select(batch_df.columns)


def state_partitions(feed_bytes: int, num_cores: int) -> int:
    """Return the number of state partitions to use for the given input size.

    Every task sends the driver a metric for each partition of each state store, so this traffic
    is quadratic in the partition count. Once all cores are in use, the count therefore scales with
    the square root of the input size, rounded up to a multiple of the core count.
    """
    max_partitions = feed_bytes // MIN_BYTES_PER_PARTITION + 2
    return min(max_partitions, num_cores * ceil(sqrt(max_partitions) / num_cores))


def replay(
    job: StreamJob, source: str, deliveries_per_run: Sequence[int] = (2, 1)
) -> DataFrame:
    """Replay the full feeds at ``source`` through a new job and return its result.

    Rows are hash-partitioned into deliveries and arrive unmodified, out of event-time order. By
    default the job processes two deliveries, stops, and processes the third after a restart.
    """
    if job.checkpoint.exists():
        raise ValueError(f"{job.name} has run in {job.warehouse.folder.path} before")
    book = Book(job.spark, source)
    work_dir = shared_folder(job.spark).new_temporary_child("replay")
    inbox = work_dir / "inbox"
    total_deliveries = sum(deliveries_per_run)

    def partition_feed(feed: str) -> None:
        staged_df = book.staged(feed)
        deliveries_df = staged_df.withColumn(
            "delivery", pmod(xxhash64(*staged_df.columns), lit(total_deliveries))
        )
        deliveries_df.write.partitionBy("delivery").parquet((work_dir / feed).path)
        (inbox / feed).make()

    def move_to_inbox(delivery_id: int) -> None:
        for feed in job.feeds:
            delivery_dir = work_dir / feed / f"delivery={delivery_id}"
            if delivery_dir.exists():
                delivery_dir.move_to(inbox / feed / str(delivery_id))

    run_concurrently(job.spark, partition_feed, job.feeds)
    delivery_ids = iter(range(total_deliveries))
    partitions = state_partitions(
        work_dir.size_in_bytes(), job.spark.sparkContext.defaultParallelism
    )
    for num_deliveries in deliveries_per_run:
        move_to_inbox(next(delivery_ids))
        query = job.start(inbox.path, partitions)
        try:
            query.processAllAvailable()
            for _ in range(num_deliveries - 1):
                move_to_inbox(next(delivery_ids))
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


@contextmanager
def _with_state_config(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Set the state config for a query to capture at startup, then restore the previous values."""
    with _START_LOCK:
        previous_conf = {
            key: spark.conf.get(key, None)
            for key in (*STATE_DEFAULTS, SHUFFLE_PARTITIONS)
        }
        try:
            for key, default in STATE_DEFAULTS.items():
                spark.conf.set(key, previous_conf[key] or default)
            if partitions:
                spark.conf.set(
                    SHUFFLE_PARTITIONS, min(partitions, shuffle_partitions(spark))
                )
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
