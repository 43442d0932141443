"""Handle schema drift by conforming snapshots to the readings schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from stratolake.functions.timestamps import instant_to_utc
from stratolake.layers.staging import AUDIT_COLUMNS
from stratolake.sources.schemas import (
    MEASURES,
    READING_COLUMNS,
    READINGS_SCHEMA,
    SchemaMismatchError,
)

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class ConformResult:
    """A snapshot's conformed and rejected rows, with the schema drift that was detected.

    ``rejected`` keeps the snapshot's original columns and adds ``quarantine_reason``. It is None
    when no column needs a conversion that can fail.
    """

    readings: DataFrame
    rejected: DataFrame | None
    added_columns: list[str]
    retyped_columns: dict[str, str]


def conform_schema(snapshot: DataFrame) -> ConformResult:
    """Match a snapshot's columns by name and cast those whose type has changed.

    Measures may be strings or any numeric type, and the timestamp may be timezone-aware. Strings
    must be blank or a plain decimal number; any other value, such as ``1,013`` or ``1013 hPa``,
    rejects the whole row rather than being coerced. A missing column or any other type change
    raises ``SchemaMismatchError``.
    """
    source_types = {field.name: field.dataType for field in snapshot.schema}
    missing_columns = [name for name in READING_COLUMNS if name not in source_types]
    if missing_columns:
        raise SchemaMismatchError(f"the snapshot lacks the columns {missing_columns}")

    retyped_columns = [
        name
        for name in READING_COLUMNS
        if source_types[name] != READINGS_SCHEMA[name].dataType
    ]
    cast_exprs = {
        name: _cast_column(name, source_types[name]) for name in retyped_columns
    }
    parse_errors = [
        F.when(
            (F.trim(name) != "") & cast_exprs[name].isNull(), f"{name} is not a number"
        )
        for name in retyped_columns
        if isinstance(source_types[name], StringType)
    ]

    valid_df, rejected_df = snapshot, None
    if parse_errors:
        reason = F.concat_ws("; ", *parse_errors)
        valid_df = snapshot.filter(reason == "")
        rejected_df = snapshot.filter(reason != "").withColumn(
            "quarantine_reason", reason
        )
    return ConformResult(
        readings=valid_df.withColumns(cast_exprs).select(*READING_COLUMNS),
        rejected=rejected_df,
        added_columns=[
            name
            for name in source_types
            if name not in (*READINGS_SCHEMA.names, *AUDIT_COLUMNS)
        ],
        retyped_columns={
            name: source_types[name].simpleString() for name in retyped_columns
        },
    )


def to_quarantine(rejected_df: DataFrame) -> DataFrame:
    """Serialize rejected staging rows as JSON so the quarantine schema is unaffected by drift."""
    metadata_columns = ("run_date", "source_file", "quarantine_reason")
    source_columns = rejected_df.drop(*metadata_columns, *AUDIT_COLUMNS).columns
    source_row = F.struct(*(f"`{name}`" for name in source_columns))
    options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return rejected_df.select(
        *metadata_columns, F.to_json(source_row, options).alias("source_row")
    )


def _cast_column(name: str, source_type: DataType) -> Column:
    if name in MEASURES and isinstance(source_type, NumericType):
        return F.col(name).cast("double")
    if name in MEASURES and isinstance(source_type, StringType):
        trimmed = F.trim(name)
        return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.cast("double"))
    if name == "timestamp" and isinstance(source_type, TimestampType):
        return instant_to_utc(F.col(name))
    raise SchemaMismatchError(
        f"cannot convert column {name} from {source_type.simpleString()}"
    )
