"""Base class for streaming jobs, providing the file source, checkpointing and log replay."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import time_bucket
from playledger.operators.frames import union_feeds, union_all
from playledger.schemas import Feed
from playledger.session import TABLE_CODEC, interim_scope, short_scans


class StreamJob(ABC):
    """Reads typed Parquet files from `<inbox>/<feed>` and stores its tables under `folder`."""

    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, streams: Mapping[Feed, DataFrame]) -> DataFrame:
        """Build the input stream for `apply`. By default, union all rows, tagged with `feed`."""
        return union_feeds(streams.get, self.feeds)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Spark retries the same batch after an interruption."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the tables."""

    def start(
        self, inbox: str, interval: str | None = None, max_files: int = 10000
    ) -> StreamingQuery:
        """Resume from the checkpoint and poll for files at a trigger `interval`, e.g. "10 minutes".

        Without an interval, the query processes the currently available files and then stops.
        """
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files)
        streams = {
            feed: reader.schema(feed.schema).parquet(f"{inbox}/{feed.name}")
            for feed in self.feeds
        }
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(streams)
            .writeStream.trigger(**trigger)
            .foreachBatch(self._take)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def replay(
        self, read_log: Callable[[Feed], DataFrame], inbox: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay stored logs through the job in ingestion order and return the result.

        Each of the roughly equal batches is copied to `inbox` and processed by a new query run.
        """
        arrival_ts = coalesce("ingest_ts", col("event_date").cast("timestamp_ntz"))
        minute = time_bucket(arrival_ts, timedelta(minutes=1))
        minutes = union_all(
            read_log(feed).select(minute.alias("minute")) for feed in self.feeds
        )
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = minutes.approxQuantile("minute", probabilities, relativeError=0.01)
        for lower, upper in pairwise([-math.inf, *boundaries, math.inf]):
            for feed in self.feeds:
                batch = read_log(feed).filter((minute > lower) & (minute <= upper))
                batch.write.mode("append").parquet(
                    f"{inbox}/{feed.name}", compression=TABLE_CODEC
                )
            self.start(inbox).awaitTermination()
        return self.result()

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        with interim_scope(), short_scans(self.spark), short_scans(batch.sparkSession):
            self.apply(batch, batch_id)
