"""Streaming sessionization of each place's readings."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.timestamps import HOUR
from stratolake.operators.joins import skew_aware_join
from stratolake.operators.spans import build_block_spans, merge_spans
from stratolake.sources.days import Days, collect_distinct_days
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.selections import filter_keyed_readings
from stratolake.sources.table import Table
from stratolake.streaming.inbox import MicroBatch
from stratolake.streaming.ledger import deduplicate_against_ledger

_SPAN_TO_SESSION_COLUMNS = {
    "span_start": "session_start",
    "span_end": "session_end",
    "length": "readings",
}
_SESSION_TO_SPAN_COLUMNS = {
    session: span for span, session in _SPAN_TO_SESSION_COLUMNS.items()
}


@dataclass(frozen=True)
class ReportingSessions:
    """Sink that groups readings into sessions, split at gaps of more than ``max_pause_hours``.

    A late reading can merge two sessions. ``ledger`` records the batch in which each id was first
    seen. A batch's new readings are merged into the existing sessions without reprocessing earlier
    readings. ``sessions`` is partitioned by ``session_end``, so partition pruning skips sessions
    that ended well before the batch's readings.
    """

    ledger: Table
    sessions: Table
    max_pause_hours: int = 4

    def __call__(self, batch: MicroBatch) -> None:
        readings = filter_keyed_readings(batch.rows).select(
            "id", *PLACE_KEY, "timestamp"
        )
        unseen_readings = deduplicate_against_ledger(readings, self.ledger, batch.days)
        self.ledger.append(unseen_readings.withColumn("batch", F.lit(batch.name)))
        if batch.is_in(self.sessions):
            return
        new_readings = self.ledger.read(batch.days).filter(F.col("batch") == batch.name)
        spans = build_block_spans(
            new_readings, PLACE_KEY, self.max_pause_hours
        ).withColumnsRenamed(_SPAN_TO_SESSION_COLUMNS)
        if not self.sessions.exists():
            self.sessions.overwrite(self._merged(spans), batch.tags)
            return
        self.sessions.update(
            spans,
            lambda existing, new: self._merged(existing.unionByName(new)),
            self._ends_of_sessions_near(new_readings, batch.days - {None}),
            batch.tags,
        )

    def _merged(self, sessions: DataFrame) -> DataFrame:
        spans = merge_spans(
            sessions.withColumnsRenamed(_SESSION_TO_SPAN_COLUMNS),
            PLACE_KEY,
            self.max_pause_hours,
        )
        return spans.withColumnsRenamed(_SPAN_TO_SESSION_COLUMNS)

    def _ends_of_sessions_near(self, readings: DataFrame, days: Days) -> Days:
        """Return the end days of existing sessions that ``readings`` on ``days`` could extend."""
        if not days:
            return set()
        recent_sessions = self.sessions.read_from(
            min(days) - math.ceil(self.max_pause_hours / 24)
        )
        max_gap = F.lit(self.max_pause_hours * HOUR)
        time_bounds = readings.groupBy(*PLACE_KEY).agg(
            (F.min("timestamp") - max_gap).alias("since"),
            (F.max("timestamp") + max_gap).alias("until"),
        )
        sessions_with_bounds = skew_aware_join(recent_sessions, time_bounds, PLACE_KEY)
        overlapping_sessions = sessions_with_bounds.filter(
            "session_end >= since and session_start <= until"
        )
        return collect_distinct_days(overlapping_sessions, "session_end")
