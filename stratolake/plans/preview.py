"""Dry runs that preview the effect of loading a delivery without modifying any table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.keys import SURROGATE_KEY
from stratolake.functions.local_days import MAX_DAYS_FROM_UTC
from stratolake.history.restatements import restated_days
from stratolake.layers.bronze import to_bronze
from stratolake.layers.closing import OpenDays
from stratolake.layers.conform import conform_schema
from stratolake.layers.gold import to_gold
from stratolake.layers.silver import to_silver
from stratolake.operators.merge import conflicts, replace_scope, filter_to_scope, upsert
from stratolake.plans.incremental import affected_days, affected_hours
from stratolake.plans.lake import Lake
from stratolake.plans.run import Run
from stratolake.sources.days import Delivery, expand_days, is_on_days
from stratolake.sources.schemas import PLACE_DAY_KEY, SET_ASIDE_COLUMN
from stratolake.sources.scratch import materialize
from stratolake.sources.selections import select_rows_to_merge, filter_keyed_readings


@dataclass(frozen=True)
class LayerState:
    """The contents of bronze, silver and gold, either persisted or computed lazily."""

    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame

    @classmethod
    def stored_in(cls, lake: Lake) -> LayerState:
        """Read the current state of the layers from ``lake``."""
        return cls(lake.bronze.read(), lake.silver.read(), lake.gold.read())

    @classmethod
    def rebuilt_from(cls, bronze: DataFrame, run: Run) -> LayerState:
        """Rebuild the layers from ``bronze`` alone, with no stale rows from earlier upserts."""
        silver = to_silver(bronze, run.clock, run.rules)
        return cls(bronze, silver, to_gold(silver, run.clock, run.calendar))

    @classmethod
    def first_load(cls, readings: DataFrame, run: Run) -> LayerState:
        """Build the layers that result from loading ``readings`` into an empty lake."""
        return cls.rebuilt_from(to_bronze(readings, run.clock, run.source_system), run)


@dataclass(frozen=True)
class Preview:
    """A dry run of a pending delivery. Only the days that it can affect are processed."""

    before: LayerState
    delivery: Delivery
    run: Run
    open_days: OpenDays = OpenDays()

    @classmethod
    def of_snapshot(cls, lake: Lake, run: Run) -> Preview:
        """Create a preview of loading the run date's snapshot into the stored layers."""
        readings = conform_schema(lake.snapshots.read(run.run_date)).readings
        accepted_df = readings.filter(~lake.open_days().is_expired(run.calendar))
        return cls(
            LayerState.stored_in(lake), Delivery(accepted_df), run, lake.open_days()
        )

    def conflicts(self) -> DataFrame:
        """Return the keys whose rows the bronze and gold merges would reject, by ``layer``."""
        bronze_conflicts = conflicts(
            self._bronze_due(), self._delivered(), SURROGATE_KEY, "city"
        )
        silver_updates = self._winners()
        update_keys = filter_keyed_readings(silver_updates).select("timestamp", "city")
        silver = replace_scope(self.before.silver, silver_updates, update_keys)
        # Daily rows that share a key differ by country, so their metrics need not be computed.
        gold_updates = to_gold(silver, self.run.clock, self.run.calendar).filter(
            self.open_days.is_open()
        )
        gold_updates = gold_updates.select(SURROGATE_KEY, *PLACE_DAY_KEY)
        gold_conflicts = conflicts(
            self.before.gold, gold_updates, SURROGATE_KEY, "city"
        )
        return bronze_conflicts.select(F.lit("bronze").alias("layer"), "*").unionByName(
            gold_conflicts.withColumn("layer", F.lit("gold"))
        )

    def restatements(self) -> DataFrame:
        """Return the published place-days that an incremental run would insert, update or delete."""
        hour_scope = affected_hours(self.delivery.rows)
        day_scope = affected_days(self.delivery.rows, self.run.calendar, self.open_days)
        scan_days = expand_days(self.delivery.days, 2 * MAX_DAYS_FROM_UTC)
        silver = replace_scope(
            self.before.silver.filter(is_on_days("timestamp", scan_days)),
            hour_scope.readings_in(self._winners()),
            hour_scope.groups,
            hour_scope.grain,
        )
        published_gold = self.before.gold.filter(is_on_days("reporting_day", scan_days))
        recomputed_gold = to_gold(
            day_scope.readings_in(silver), self.run.clock, self.run.calendar
        )
        return restated_days(
            filter_to_scope(published_gold, day_scope.groups), recomputed_gold
        )

    def _delivered(self) -> DataFrame:
        return to_bronze(self.delivery.rows, self.run.clock, self.run.source_system)

    def _bronze_due(self) -> DataFrame:
        return select_rows_to_merge(self.before.bronze, "timestamp", self.delivery.days)

    def _winners(self) -> DataFrame:
        """Return the silver rows for the delivered days after the bronze upsert.

        The result is materialized to avoid recomputation.
        """
        merged_df = upsert(self._bronze_due(), self._delivered(), SURROGATE_KEY)
        bronze = merged_df.filter(~F.col(SET_ASIDE_COLUMN)).drop(SET_ASIDE_COLUMN)
        return materialize(to_silver(bronze, self.run.clock, self.run.rules), "winners")
