"""Running streaming aggregates into result tables, and the message topic source.

Writing each micro-batch's changed rows over the whole result table would
lose every key the batch did not touch, so the default sink upserts the
changed keys into a :class:`MergeTable`; the overwrite behaviour stays
available as ``mode="replace"``.  Every query has its
own checkpoint folder, so a restart resumes from the last committed offsets and
state, and a replayed micro-batch rewrites the same batch folder.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from heatledger.sources.merge_table import MergeTable

# Columns of a message as a topic reader delivers it.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)


def message_source(spark: SparkSession, source: dict) -> DataFrame:
    """Subscribe to the weather topic.

    ``source`` holds ``format``: ``"kafka"`` with ``bootstrap`` and ``topic``
    (read from the earliest offset, so a first start includes the backlog), or
    ``"files"`` with ``path``: a folder of Parquet files holding message rows,
    which replays a recorded topic; ``max_files_per_trigger`` limits each
    micro-batch.
    """
    kind = source.get("format", "files")
    if kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source["bootstrap"])
            .option("subscribe", source["topic"])
            .option("startingOffsets", source.get("starting_offsets", "earliest"))
        )
        if source.get("max_offsets_per_trigger"):
            reader = reader.option("maxOffsetsPerTrigger", str(source["max_offsets_per_trigger"]))
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if source.get("max_files_per_trigger"):
        reader = reader.option("maxFilesPerTrigger", str(source["max_files_per_trigger"]))
    return reader.parquet(source["path"])


def microbatch_sink(
    stream: DataFrame,
    table: MergeTable,
    checkpoint: str,
    mode: str = "upsert",
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "update",
    compact_every: int | None = 100,
    change: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Start ``stream`` in update mode, merging each micro-batch into ``table``.

    ``change`` may turn a micro-batch and its number into the rows to be written.

    ``mode="upsert"`` merges the changed keys; ``mode="replace"`` overwrites
    the table with the batch's rows only.  ``output_mode="complete"`` (for
    aggregates whose keys can merge, such as session windows) re-emits the
    whole result each batch and always replaces.  With ``available_now`` the query
    processes what the source holds and stops; otherwise it runs on
    ``processing_time`` until stopped.  Every ``compact_every`` batches an
    upserted table is compacted, so reads stay proportional to the table, not
    to the number of batches.
    """
    write = table.merge if mode == "upsert" and output_mode == "update" else table.replace

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write(change(batch, batch_id) if change else batch, batch_id)
        if write == table.merge and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch.sparkSession, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


class MessageCounter(StreamingQueryListener):
    """Counts the messages that each query of a session reads, however many micro-batches it takes."""

    def __init__(self) -> None:
        self.read: Counter[str] = Counter()
        self.ended: set[str] = set()
        self.changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.read[str(event.progress.runId)] += event.progress.numInputRows

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.ended.add(str(event.runId))
            self.changed.notify_all()

    def total(self, query: StreamingQuery, timeout: float = 60.0) -> int:
        """Messages read by a query that has ended; its last reports may still be on their way, and are waited for."""
        with self.changed:
            if not self.changed.wait_for(lambda: str(query.runId) in self.ended, timeout):
                raise RuntimeError("the end of a streaming query wasn't reported")
        return self.read[str(query.runId)]
