"""Trips cut from readings read as a live stream, revised as late readings land.

Each micro-batch of raw readings is typed as the bronze layer types them (rows that do not
parse go to a quarantine folder of that batch) and merged into a :class:`TripStore`, which
replaces the trips of every vehicle the batch touches by that vehicle's rebuilt trips and
updates the per-hour counts of trip starts by difference. No reading is dropped as late: a
vehicle's minute rows stay in the store for the whole period, so a reading landing weeks after
its time still splits, joins or extends the right trips.

Restarts: Spark records in the query's checkpoint which input each micro-batch took and which
batches finished. The store records the last batch it merged, keyed by the micro-batch id, and
skips a batch it has already merged, so a batch replayed after a stop changes nothing and no
reading is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from odflow.operators.cleaning import bronze_rows, quarantined_rows, typed_layer
from odflow.plans.incremental import TripStore
from odflow.settings import GAP_MIN, PERIOD_END, PERIOD_START


class TripStream:
    """A trip store fed by a stream of raw readings.

    Layout under ``root``: ``trips`` (the :class:`TripStore`), ``quarantine/batch=N`` (rows of
    micro-batch ``N`` that did not parse) and ``checkpoint`` (the streaming query's own state).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_min: int = GAP_MIN,
        start: str = PERIOD_START,
        end: str = PERIOD_END,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TripStore(spark, f"{self.root}/trips", gap_min, start, end)
        self.checkpoint = f"{self.root}/checkpoint"

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.state()[0]:
            return
        # Kept typed, so that each reading's texts are parsed once.
        layer = typed_layer(batch).persist()
        try:
            quarantined_rows(layer).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
            self.store.apply(bronze_rows(layer), batch_id)
        finally:
            layer.unpersist()

    def start(self, readings: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Start merging the streaming DataFrame of raw readings.

        With ``processing_time`` (for example ``"1 minute"``) the query runs until stopped;
        without it, it takes all input available now, in micro-batches, and then stops.
        """
        writer = readings.writeStream.foreachBatch(self._merge).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self, readings: DataFrame) -> None:
        """Merge everything landed so far and return when done."""
        query = self.start(readings)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def trips(self) -> DataFrame:
        """The latest version of every trip; columns as the full trip build returns them."""
        return self.store.trips()

    def hour_counts(self) -> DataFrame:
        """Live counts of trip starts per calendar hour."""
        return self.store.hour_counts()
