"""Tests for lakes that are large enough, relative to task size, to bucket their readings."""

from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratolake.layers.bronze import to_bronze
from stratolake.layers.bundles import (
    BucketSpec,
    strip_derived_keys,
    restore_derived_keys,
)
from stratolake.layers.silver import to_silver
from stratolake.layers.stored_silver import silver_from_files
from stratolake.operators.sizing import small_tasks
from stratolake.plans.run import Run
from stratolake.plans.sql import build_run_ctes
from stratolake.plans.stages import run_bronze, run_silver
from stratolake.sources.datasets import next_readings, raw_readings
from tests.support import (
    assert_same_rows,
    make_df,
    get_plan,
    make_reading,
    settings,
    collect_values,
)

FIRST, SECOND = (Run(date(2025, 1, day)).pinned() for day in (6, 7))


def test_bucketed_merges_match_reference_sql(spark, awkward, lake, bundling):
    for run, load_readings in ((FIRST, raw_readings), (SECOND, next_readings)):
        run_bronze(lake, run, load_readings(spark, awkward.path))
        run_silver(lake, run)
    ctes = build_run_ctes(
        [("raw_readings", "2025-01-06"), ("next_readings", "2025-01-07")]
    )
    for name in ("bronze", "silver"):
        assert_same_rows(lake.table(name).read(), awkward.rows(f"{ctes} FROM {name}_2"))


def test_deduplication_shuffles_only_days_split_across_files(
    spark, awkward, lake, bundling
):
    run_bronze(lake, FIRST, raw_readings(spark, awkward.path))
    with silver_from_files(lake.bronze.read(), FIRST.clock, FIRST.rules) as silver:
        assert "Exchange" not in get_plan(silver)
    lake.bronze.append(to_bronze(next_readings(spark, awkward.path), SECOND.clock))
    with silver_from_files(lake.bronze.read(), FIRST.clock, FIRST.rules) as silver:
        assert "Exchange" in get_plan(silver)
        assert_same_rows(
            silver.drop("is_in_place"), to_silver(lake.bronze.read(), FIRST.clock)
        )


def test_skewed_city_day_is_not_bucketed(spark, bundling):
    assert (
        BucketSpec.plan(
            make_df(spark, [make_reading(1, "Perth", "2025-01-01")] * 3 * bundling)
        )
        is None
    )


def test_strip_derived_keys_nulls_only_derivable_keys_and_round_trips(spark):
    cities = enumerate(["Perth", "Sydney", "Adelaide", None])
    df = to_bronze(
        make_df(
            spark, [make_reading(*id_and_city, "2025-01-01") for id_and_city in cities]
        ),
        FIRST.clock,
    )
    key_expr = "case city when 'Sydney' then 'own' when 'Adelaide' then null else surrogate_key end"
    df = df.withColumn("surrogate_key", F.expr(key_expr))
    assert collect_values(strip_derived_keys(df), "surrogate_key") == [
        None,
        "own",
        None,
        None,
    ]
    assert_same_rows(restore_derived_keys(strip_derived_keys(df)), df)


def test_tables_are_compressed_with_zstandard(spark, lake):
    run_bronze(lake, FIRST, make_df(spark, [make_reading(1, "Perth", "2025-01-01")]))
    (file,) = lake.bronze.read().inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_small_tasks_keeps_lower_limits_and_restores_session_config(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {conf_key: "1m"}):
        original_conf = spark.conf.getAll
        with small_tasks(spark):
            assert spark.conf.get(conf_key) == str(1 << 20)
        assert spark.conf.getAll == original_conf
