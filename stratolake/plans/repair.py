"""Rebuild a lake from its bronze table, removing the stale rows left by upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.keys import SURROGATE_KEY
from stratolake.functions.timestamps import day_number
from stratolake.layers.bi import to_bi
from stratolake.layers.bronze import bronze_key
from stratolake.layers.bundles import bucket_for_write
from stratolake.layers.gold import to_gold
from stratolake.layers.stored_silver import silver_from_files
from stratolake.operators.joins import salted_join
from stratolake.plans.daily import run_reports
from stratolake.plans.lake import Lake
from stratolake.plans.run import Run, StageReport
from stratolake.plans.stages import report_stage, union_closed_days
from stratolake.quality.spellings import find_spelling_variants
from stratolake.sources.scratch import materialize
from stratolake.sources.table import WriteCounts


def repair_lake(
    lake: Lake, run: Run, normalize_names: bool = True
) -> list[StageReport]:
    """Fully rebuild silver, gold, bi and both reports from bronze.

    If ``normalize_names`` is set, city names in bronze are first normalized to their most common
    spelling. Gold rows for closed days are preserved because their readings have been deleted.
    An interrupted repair is safe to rerun.
    """

    def overwrite_table(name: str, df: DataFrame) -> StageReport:
        return report_stage(
            name, run, lake.table(name).overwrite(df, lake.lineage(name))
        )

    stage_reports = [normalize_bronze_city_names(lake, run)] if normalize_names else []
    with silver_from_files(lake.bronze.read(), run.clock, run.rules) as silver_df:
        stage_reports.append(overwrite_table("silver", silver_df))
    gold_df = to_gold(lake.silver.read(), run.clock, run.calendar)
    stage_reports.append(
        overwrite_table(
            "gold", union_closed_days(lake, gold_df.filter(lake.open_days().is_open()))
        )
    )
    stage_reports.append(overwrite_table("bi", to_bi(lake.gold.read(), run.clock)))
    return stage_reports + run_reports(lake, run)


def normalize_bronze_city_names(lake: Lake, run: Run) -> StageReport:
    """Apply canonical city names and recompute keys, rewriting only the affected day partitions."""
    variants = find_spelling_variants(lake.bronze.read()).filter("not is_usual")
    variants = materialize(variants.select("city", "usual_city"), "variants")
    affected_df = salted_join(
        lake.bronze.read().select("city", "timestamp"), variants, ["city"]
    )
    counts_by_day = dict(
        affected_df.groupBy(day_number(F.col("timestamp"))).count().collect()
    )
    counts = WriteCounts(0)
    if counts_by_day:
        tags = lake.present_lineage("bronze")
        counts = lake.bronze.update(
            variants, _apply_canonical_names, counts_by_day.keys(), tags
        )
    return report_stage("bronze", run, counts, rows_respelt=sum(counts_by_day.values()))


def _apply_canonical_names(bronze: DataFrame, variants: DataFrame) -> DataFrame:
    return bucket_for_write(
        salted_join(bronze, variants, ["city"], "left")
        .withColumn("city", F.coalesce("usual_city", "city"))
        .withColumn(SURROGATE_KEY, bronze_key())
        .select(*bronze.columns)
    )
