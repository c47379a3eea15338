"""Input schema definitions and schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_diff, timestamp_micros
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOG_SCHEMAS = {
    "order_details": schema(
        position_id=BIGINT,
        log_id=BIGINT,
        item_id=BIGINT,
        status_id=BIGINT,
        dt=TIMESTAMP,
        delivery_dt=DATE,
        is_marketplace=INT,
    ),
    "item_locations": schema(item_id=BIGINT, mx=BIGINT, dt=TIMESTAMP, isdeleted=INT),
    "item_states": schema(item_id=BIGINT, state_id=STRING, dt=TIMESTAMP),
    "operations": schema(
        item_id=BIGINT, employee_id=BIGINT, prodtype_id=BIGINT, dt=TIMESTAMP
    ),
    "turnstile": schema(employee_id=BIGINT, office_id=BIGINT, dt=TIMESTAMP, is_in=INT),
}

# In each lookup table, the first column is the join key and the second is the lookup value.
LOOKUP_SCHEMAS = {
    "storage_places": schema(mx=BIGINT, mx_type_id=BIGINT),
    "employees": schema(employee_id=BIGINT, department_id=BIGINT),
    "departments": schema(department_id=BIGINT, parent_department_id=BIGINT),
    "prod_types": schema(prodtype_id=BIGINT, prodtypepart_id=BIGINT),
}

INPUT_SCHEMAS = LOG_SCHEMAS | LOOKUP_SCHEMAS


def require_columns(
    columns: list[str], expected_schema: StructType, table_name: str
) -> None:
    """Raise `SchemaError` if an expected column is missing. Matching is case-insensitive."""
    actual_names = {name.lower() for name in columns}
    missing_names = [
        name for name in expected_schema.names if name.lower() not in actual_names
    ]
    if missing_names:
        raise SchemaError(
            f"{table_name} lacks required columns: {', '.join(missing_names)}"
        )


def conform_to_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Select the expected columns by name and cast them to the expected types.

    Only lossless casts are allowed: between integer-compatible types, where overflow fails the
    job, and from `timestamp_ntz`, which is interpreted as UTC.
    """
    if df.schema.toNullable() == expected_schema:
        return df
    require_columns(df.columns, expected_schema, table_name)
    actual = {field.name.lower(): field for field in df.schema}
    return df.select(
        *(
            _cast_column(actual[field.name.lower()], field, table_name)
            for field in expected_schema
        )
    )


def _cast_column(actual: StructField, expected: StructField, table_name: str) -> Column:
    column = col(actual.name)
    if actual.dataType == expected.dataType:
        return column if actual.name == expected.name else column.alias(expected.name)
    if isinstance(actual.dataType, TimestampNTZType) and expected.dataType == TIMESTAMP:
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        micros = timestamp_diff("MICROSECOND", epoch, column)
        return timestamp_micros(micros).alias(expected.name)
    if _is_integer_compatible(actual.dataType) and isinstance(
        expected.dataType, IntegralType
    ):
        return column.cast(expected.dataType).alias(expected.name)
    raise SchemaError(
        f"{table_name}.{expected.name} must be {expected.dataType.simpleString()}, "
        f"not {actual.dataType.simpleString()}"
    )


def _is_integer_compatible(data_type: DataType) -> bool:
    # Unsigned 64-bit IDs are read as decimal(20,0), and some databases return flags as booleans.
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    return is_integral_decimal or isinstance(data_type, IntegralType | BooleanType)
