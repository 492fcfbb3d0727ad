"""Schema definitions and validation for the tables that jobs read."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SPEED_EVENTS = schema(
    event_id=LONG,
    plate=STRING,
    event_ts=TIMESTAMP_NTZ,
    speed=DOUBLE,
    duration_s=LONG,
    category=STRING,
    driver_name=STRING,
    key_id=STRING,
    site=STRING,
    tracker_id=STRING,
    distance=DOUBLE,
    address=STRING,
    city=STRING,
    state=STRING,
    year_month=STRING,
    driver_id=STRING,
    branch_code=STRING,
    cost_center=STRING,
    supervisor_id=STRING,
    manager_name=STRING,
    loaded_at=TIMESTAMP_NTZ,
)
DRIVER_SESSIONS = schema(
    plate=STRING,
    start_ts=TIMESTAMP_NTZ,
    end_ts=TIMESTAMP_NTZ,
    driver_name=STRING,
    key_id=STRING,
)
CATEGORY_HISTORY = schema(
    category=STRING, plate=STRING, tracker_id=STRING, site=STRING, snapshot_date=DATE
)
SITE_CONTACTS = schema(
    contact_seq=LONG,
    site=STRING,
    region=STRING,
    email1=STRING,
    manager=STRING,
    email2=STRING,
    transport=STRING,
    email3=STRING,
)
EVENT_FEED = schema(line_id=LONG, event_id=LONG, sent_at=TIMESTAMP_NTZ, payload=STRING)
DELIVERY_LOG = schema(
    attempt_id=LONG,
    run_date=DATE,
    report_site=STRING,
    attempted_at=TIMESTAMP_NTZ,
    outcome=STRING,
    reply=STRING,
)

SCHEMAS = {
    "speed_events": SPEED_EVENTS,
    "driver_sessions": DRIVER_SESSIONS,
    "category_history": CATEGORY_HISTORY,
    "site_contacts": SITE_CONTACTS,
    "event_feed": EVENT_FEED,
    "delivery_log": DELIVERY_LOG,
}

# Optional daily partitioning for large tables: (partition column, source timestamp column).
DAY_PARTITIONS = {
    "speed_events": ("event_day", "event_ts"),
    "driver_sessions": ("end_day", "end_ts"),
}

MERGED_EVENTS = StructType([*SPEED_EVENTS, StructField("event_day", DATE)])
VIOLATION_HISTORY = schema(
    event_id=LONG,
    event_ts=TIMESTAMP_NTZ,
    run_date=DATE,
    plate=STRING,
    site=STRING,
    category=STRING,
    speed=DOUBLE,
    speed_limit=IntegerType(),
    duration_s=LONG,
    driver_name=STRING,
    key_id=STRING,
    session_start=TIMESTAMP_NTZ,
    in_fleet_report=BooleanType(),
)


def project_schema(source_schema: StructType, columns: Iterable[str]) -> StructType:
    """Return a schema containing only the given columns."""
    return StructType([source_schema[name] for name in columns])


def enforce_schema(df: DataFrame, expected: StructType, table_name: str) -> DataFrame:
    """Select the expected columns in order, or raise one ``SchemaError`` listing all mismatches."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual_type = actual_types[field.name].simpleString()
            expected_type = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df if df.columns == expected.names else df.select(*expected.names)
