"""Continuous bar ingest: bar files are applied to the bars table as they are delivered.

The stream is a folder of deliveries: the listing entry of each bar file beside
the file's rows (see ``deliveries``).  Each micro-batch reads only its own rows
and merges them into a ``BarTable`` by ticker-day, so after every file has been
consumed the table equals the batch ingest over all files, whatever the arrival
split.

Exactly-once: the stream's checkpoint records which deliveries were
consumed, and a micro-batch replayed after a stop finds its files in the
table's ledger and changes nothing.  Re-delivered files are skipped the same
way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revertex.sources.bar_table import DELIVERY, BarTable


def start_bar_ingest(spark: SparkSession, delivery_dir: str, table_root: str, checkpoint_dir: str,
                     files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that merges the deliveries of ``delivery_dir`` into the table at ``table_root``.

    A bar file's rows must come in one micro-batch.  Where a delivery spreads them over
    several files, ``files_per_trigger`` must take in the whole delivery.
    """
    table = BarTable(spark, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch)

    delivered = (
        spark.readStream.schema(DELIVERY)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(delivery_dir)
    )
    writer = delivered.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
