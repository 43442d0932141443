"""Input schemas. Timestamps have no time zone and hold UTC values."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS_SCHEMA = _build_schema(
    id=LongType(),
    city=StringType(),
    country=StringType(),
    temperature=DoubleType(),
    feels_like=DoubleType(),
    humidity=DoubleType(),
    description=StringType(),
    wind_speed=DoubleType(),
    wind_direction=DoubleType(),
    pressure=DoubleType(),
    visibility=DoubleType(),
    weather_category=StringType(),
    timestamp=TimestampNTZType(),
)

DATED_READINGS_SCHEMA = StructType(
    [*READINGS_SCHEMA.fields, StructField("run_date", DateType())]
)

DAILY_ARCHIVE_SCHEMA = _build_schema(
    city=StringType(),
    country=StringType(),
    reporting_day=DateType(),
    avg_temperature=DoubleType(),
    max_temperature=DoubleType(),
    min_temperature=DoubleType(),
    avg_feels_like=DoubleType(),
    avg_humidity=DoubleType(),
    avg_wind_speed=DoubleType(),
    avg_pressure=DoubleType(),
    total_readings=LongType(),
    valid_readings=LongType(),
    aggregated_at=TimestampNTZType(),
)

CITY_REGISTER_SCHEMA = _build_schema(
    city_id=LongType(),
    city=StringType(),
    country=StringType(),
    time_zone=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

QUALITY_LIMITS_SCHEMA = _build_schema(
    rule_id=LongType(),
    country=StringType(),
    measure=StringType(),
    lower_limit=DoubleType(),
    upper_limit=DoubleType(),
    flag=StringType(),
    note=StringType(),
)

# A reading's payload columns. The id is excluded because it is only the export's row number.
READING_COLUMNS = tuple(name for name in READINGS_SCHEMA.names if name != "id")
MEASURES = tuple(
    field.name for field in READINGS_SCHEMA if field.dataType == DoubleType()
)

# City names are not unique across countries, so a place needs a composite key.
PLACE_KEY = ("city", "country")
PLACE_DAY_KEY = (*PLACE_KEY, "reporting_day")

# Optional boolean column: flagged rows are quarantined, i.e. stored separately from the table.
SET_ASIDE_COLUMN = "is_set_aside"
# Optional boolean column: flagged rows are pre-partitioned and written without a shuffle.
IN_PLACE_COLUMN = "is_in_place"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema doesn't match what a table or stage requires."""


def require_same_columns(expected: StructType, actual: StructType) -> None:
    """Raise if column names or types differ. Column order and nullability are ignored."""
    expected_fields, actual_fields = (
        {field.simpleString() for field in schema} for schema in (expected, actual)
    )
    if expected_fields != actual_fields:
        raise SchemaMismatchError(
            f"columns differ from the table's: missing {sorted(expected_fields - actual_fields)}, "
            f"unexpected {sorted(actual_fields - expected_fields)}"
        )
