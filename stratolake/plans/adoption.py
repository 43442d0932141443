"""Bootstrap a lake from externally built layers, preserving their history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from stratolake.functions.timestamps import instant_to_utc
from stratolake.layers.bi import to_bi
from stratolake.plans.lake import Lake
from stratolake.plans.preview import LayerState
from stratolake.plans.run import Run
from stratolake.sources.schemas import READINGS_SCHEMA, SchemaMismatchError
from stratolake.sources.table import WriteCounts


def import_layer(lake: Lake, name: str, df: DataFrame) -> WriteCounts:
    """Create the keyed layer ``name`` from existing rows, preserving keys and audit timestamps.

    ``df`` must have exactly the layer's columns. Timezone-aware timestamps are converted to
    timezone-naive UTC, and numeric columns are cast to the layer's types.
    """
    if lake.table(name).exists():
        raise FileExistsError(f"the lake already has a {name} table")
    schema = _layer_schemas(lake.spark)[name]
    if mismatched_cols := set(schema.names) ^ set(df.columns):
        raise SchemaMismatchError(
            f"missing or unexpected columns for {name}: {sorted(mismatched_cols)}"
        )
    tz_aware_cols = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    utc_df = df.withColumns(
        {column: instant_to_utc(F.col(column)) for column in tz_aware_cols}
    )
    return lake.table(name).overwrite(utc_df.to(schema.toNullable()))


def _layer_schemas(spark: SparkSession) -> dict[str, StructType]:
    run = Run()
    empty_state = LayerState.first_load(spark.createDataFrame([], READINGS_SCHEMA), run)
    layers = {**vars(empty_state), "bi": to_bi(empty_state.gold, run.clock)}
    return {name: df.schema for name, df in layers.items()}
