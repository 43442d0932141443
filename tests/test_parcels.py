"""Tests for packing rows into compressed columnar batches (parcels) before a shuffle."""

from datetime import date

from stratolake.layers.bronze import to_bronze
from stratolake.layers.bundles import bucket_for_write
from stratolake.operators import parcels
from stratolake.operators.merge import upsert_in_one_pass
from stratolake.operators.parcels import (
    MIN_PARCEL_ROWS,
    pack_rows_by_key,
    repartition_packed,
)
from stratolake.operators.sizing import GROUP_ROWS_SETTING
from stratolake.plans.run import Run
from stratolake.plans.stages import run_bronze
from stratolake.sources import table
from stratolake.sources.datasets import raw_readings
from stratolake.sources.files import compact_writer
from stratolake.sources.schemas import SET_ASIDE_COLUMN
from tests.support import (
    assert_same_rows,
    make_df,
    get_plan,
    make_reading,
    settings,
    collect_values,
)


def test_packs_large_key_groups_and_passes_small_groups_through(spark):
    df = spark.range(MIN_PARCEL_ROWS + 3, numPartitions=1).selectExpr(
        "id", "int(id < 3) as key"
    )
    assert collect_values(pack_rows_by_key(df, "key"), "key") == [0, 1, 1, 1]
    assert repartition_packed(df.filter("id < 0"), 2, "key").count() == 0


def test_repartition_packed_preserves_values_and_matches_hash_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "_PACKING_BYTES", 1)
    input_df = spark.range(25_000, numPartitions=2).selectExpr(
        "if(id % 500 = 0, id, id % 4) as key",
        "double(array('0', '-0', 'NaN', 'Inf', '1e-320', '21.37', null)[id % 7]) as measure",
        "array('', 'Kōrero', ' Perth', string(x'ff00'), null)[id % 5] as city",
        "cast(array('0002-01-01', '9998-12-31 23:59:59.999999', null)[id % 3] as timestamp_ntz) t",
        "if(id % 11 = 0, date '1582-10-10', null) as day",
        "cast(null as string) as note",
    )

    def select_with_partition_id(df):
        return df.selectExpr(
            "spark_partition_id()",
            "key",
            "string(measure)",
            "hex(city)",
            "t",
            "day",
            "note",
        )

    repartitioned_df = repartition_packed(input_df, 3, "key")
    assert repartitioned_df.schema == input_df.schema
    assert_same_rows(
        select_with_partition_id(repartitioned_df),
        select_with_partition_id(input_df.repartition(3, "key")),
    )


def test_large_load_packs_rows_before_single_shuffle(spark, awkward, bundling):
    bronze_df = to_bronze(
        raw_readings(spark, awkward.path), Run(date(2025, 1, 6)).pinned().clock
    )
    plan_nodes = get_plan(bucket_for_write(bronze_df)).split("\n\n")[1:]
    (exchange,) = (node for node in plan_nodes if "Exchange" in node)
    assert "_parcel" in exchange
    assert_same_rows(bucket_for_write(bronze_df).drop("is_in_place"), bronze_df)


def test_large_merge_shuffles_packed_rows_and_matches_upsert(spark, lake, monkeypatch):
    plan_nodes = []

    def compact_writer_spy(df):
        plan_nodes[:] = get_plan(df).split("\n\n")[1:]
        return compact_writer(df)

    def make_export_df(modulus: int):
        rows = [
            make_reading(
                1,
                city,
                f"2025-01-02 03:00:00.{microsecond:06}",
                temperature=modulus + duplicate_index,
            )
            for city in ("Perth", "Sydney", None)
            for microsecond in range(2 * MIN_PARCEL_ROWS)
            for duplicate_index in range(microsecond % modulus)
        ]
        return make_df(spark, rows).coalesce(1)

    monkeypatch.setattr(table, "compact_writer", compact_writer_spy)
    loads = [(Run(date(2025, 1, day)).pinned(), make_export_df(day)) for day in (3, 4)]
    with settings(spark, {GROUP_ROWS_SETTING: 1000}):
        for run, df in loads:
            run_bronze(lake, run, df)
    (exchange,) = (node for node in plan_nodes if "Exchange" in node)
    assert "_parcel#" in exchange
    target_df, source_df = (to_bronze(df, run.clock) for run, df in loads)
    merged_df = upsert_in_one_pass(target_df, source_df, "surrogate_key")
    assert_same_rows(
        lake.bronze.read(),
        merged_df.filter(f"not {SET_ASIDE_COLUMN}").drop(SET_ASIDE_COLUMN),
    )
    assert_same_rows(
        lake.bronze.read_set_aside(),
        merged_df.filter(SET_ASIDE_COLUMN).drop(SET_ASIDE_COLUMN),
    )
