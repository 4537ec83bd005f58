"""Write a stream to a table store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame

from staywise.sources import files
from staywise.sources.schemas import SourceTable
from staywise.sources.store import Transaction, TableStore
from staywise.sources.tables import find_table, create_small_dataframe, stream_table

_SOURCE = "stream"

log = logging.getLogger("staywise")


def read_source_stream(
    store: TableStore, data_dir: str, source: SourceTable
) -> DataFrame:
    """Return a streaming DataFrame for the store's source table.

    A streaming checkpoint is tied to a single source. The file or directory selected on the first run is
    therefore pinned in ``_source.json`` and reused even if a higher-priority export later appears beside it.
    """
    spark = store.spark
    metadata_path = files.join(store.folder, "_source.json")
    folder, entry = posixpath.split(find_table(spark, data_dir, source))
    if not files.exists(spark, metadata_path):
        files.write_json(spark, metadata_path, entry)
    if (pinned_entry := files.read_json(spark, metadata_path)) != entry:
        log.warning(
            "%s goes on following %s; to follow %s, use a new output folder",
            store.folder,
            pinned_entry,
            entry,
        )
    return stream_table(spark, posixpath.join(folder, pinned_entry), source)


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    write_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run, then stop.

    Spark replays interrupted micro-batches. The store commits the batch ID atomically with the batch's rows,
    so replays are idempotent: a committed batch writes nothing, and an uncommitted one sees unmodified tables.
    """
    spark = stream.sparkSession
    checkpoint_path = files.join(store.folder, "_stream")
    if store.has_applied(_SOURCE) and not files.exists(spark, checkpoint_path):
        raise RuntimeError(
            f"{store.folder} holds a stream's rows but {checkpoint_path} is gone; use a new output folder"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_applied(_SOURCE, batch_id):
            # Force evaluation with a no-op write: a stateful query saves its state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with store.change(_SOURCE, batch_id) as transaction:
            write_batch(transaction, batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not store.commit_no:
        # No data has arrived yet, so create empty tables for readers.
        with store.change() as transaction:
            write_batch(
                transaction, create_small_dataframe(spark, [], stream.schema.toDDL())
            )
