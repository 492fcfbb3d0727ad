"""Tests for schema validation, the contact sheet and the raw feed."""

import pytest
from fleetpace.sources.schemas import DRIVER_SESSIONS, SchemaError, enforce_schema
from fleetpace.sources.tables import bind_contacts
from tests.compare import assert_same_rows
from tests.rows import to_datetime, create_df

CONTACT_SHEET_SCHEMA = ", ".join(
    f"`{header}` string" for header in ("obra", "site", "a.1", *"bcde")
)


def test_reports_all_schema_errors_together(spark):
    sessions = create_df(
        spark, [], "plate int, start_ts timestamp, driver_name string, key_id string"
    )
    with pytest.raises(SchemaError) as exc_info:
        enforce_schema(sessions, DRIVER_SESSIONS, "driver_sessions")
    assert str(exc_info.value) == (
        "driver_sessions: plate is int, not string; start_ts is timestamp, not timestamp_ntz; "
        "end_ts is missing"
    )


def test_contact_columns_are_mapped_by_position(spark):
    sheet = create_df(
        spark, [(5, *"srabcde")], f"contact_seq long, {CONTACT_SHEET_SCHEMA}"
    )
    contacts = bind_contacts(sheet).select(
        "contact_seq", "site", "email1", "email2", "email3"
    )
    assert_same_rows(contacts, [(5, "s", "a", "c", "e")])


def test_contact_sheet_without_row_numbers_is_ordered_by_content(spark):
    sheet = create_df(spark, [tuple("srzbcde"), tuple("srabcde")], CONTACT_SHEET_SCHEMA)
    assert_same_rows(
        bind_contacts(sheet).select("contact_seq", "email1"), [(1, "a"), (2, "z")]
    )


def test_contact_sheet_requires_seven_columns(spark):
    with pytest.raises(SchemaError, match="needs 7 columns besides contact_seq, has 8"):
        bind_contacts(
            create_df(
                spark, [], f"contact_seq long, {CONTACT_SHEET_SCHEMA}, extra string"
            )
        )
