"""Builders for input rows. All people, plates and addresses in the tests are fictitious."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from fleetpace.sources.schemas import SCHEMAS

TRUCKS = [{"category": "CAMINHAO"}]


def to_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_event(
    event_id, event_ts="2024-01-10 10:00", loaded_at=None, **overrides
) -> dict:
    """Build a speed event row that defaults to a violation in the default report week."""
    defaults = {
        "plate": "P1",
        "tracker_id": "T1",
        "speed": 100,
        "duration_s": 60,
        "category": "CAMINHAO",
        "driver_name": "Ana",
        "site": "NORTE",
    }
    timestamps = {
        "event_ts": to_datetime(event_ts),
        "loaded_at": to_datetime(loaded_at or event_ts or "2024-01-10"),
    }
    return {"event_id": event_id, **defaults, **timestamps, **overrides}


def session(plate, start_ts, end_ts, driver_name=None, key_id=None) -> dict:
    timestamps = {"start_ts": to_datetime(start_ts), "end_ts": to_datetime(end_ts)}
    return {"plate": plate, **timestamps, "driver_name": driver_name, "key_id": key_id}


def make_contact(contact_seq, site, *emails) -> dict:
    email_fields = dict(zip(("email1", "email2", "email3"), emails))
    return {"contact_seq": contact_seq, "site": site, **email_fields}


def make_attempt(
    attempt_id, report_site, outcome, run_date=date(2024, 1, 15), minute=0
) -> dict:
    return {
        "attempt_id": attempt_id,
        "run_date": run_date,
        "report_site": report_site,
        "attempted_at": to_datetime(f"{run_date} 06:{minute:02}"),
        "outcome": outcome,
    }


def make_feed_line(line_id, event_id, payload, sent_at="2024-01-11") -> dict:
    return {
        "line_id": line_id,
        "event_id": event_id,
        "sent_at": to_datetime(sent_at),
        "payload": payload,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def create_df(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples. Using Arrow avoids a Python worker on every action."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of every file under a folder, to check that none changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
