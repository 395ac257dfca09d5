"""Fleet-wide watermark: the latest event time across all vehicles, used to close windows and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, timestamp_micros, unix_micros

from fleetzones.streaming.runner import MicroBatch, StreamSettings


class StoredWatermark:
    """A job's persisted watermark. It advances only at the end of a backlog, so backlog rows cannot make each other late."""

    def __init__(self, spark: SparkSession, settings: StreamSettings, job: str):
        self._note = settings.note(spark, job, "fleet_time")

    def advance(self, batch: MicroBatch, pings: DataFrame) -> tuple[Column, Column]:
        """Update the watermark from `pings` and return its values before and after the batch. It starts out null."""
        state = self._note.read()
        if state.get("batch") != batch.number:
            max_event_time = greatest(
                F.max(unix_micros("event_time")), lit(state.get("newest"))
            )
            (max_event_time,), previous_watermark = pings.agg(
                max_event_time
            ).first(), state.get("after")
            next_watermark = (
                max_event_time if batch.ends_backlog else previous_watermark
            )
            state = {
                "batch": batch.number,
                "newest": max_event_time,
                "before": previous_watermark,
                "after": next_watermark,
            }
            self._note.write(state)
        return tuple(
            timestamp_micros(lit(state[key]).cast("long"))
            for key in ("before", "after")
        )
