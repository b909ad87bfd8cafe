import json
from dataclasses import replace

import pytest
from rowtide.jobs.feeds import capture_change_table, capture_transaction_log
from rowtide.jobs.intake import EventIngestor, store_events
from rowtide.model import OFFSET_SCHEMA
from rowtide.operators.triggers import ChangeTable
from rowtide.storage.event_log import EventLog
from tests.builders import clock, make_envelope, make_envelopes_df, items
from tests.comparing import collect_sorted_rows


def test_stores_valid_envelopes_and_reports_rejected_ones_once(spark, tmp_path):
    # The overlong ID and the truncated image are synthetic.
    batch_df = make_envelopes_df(
        spark,
        make_envelope(1, "x" * 37),
        make_envelope(2, "a", after="{"),
        make_envelope(3, "a", after="null"),
    )
    stored_df = store_events(
        batch_df, EventLog(spark, f"{tmp_path}/log"), f"{tmp_path}/rejected", clock
    )
    assert collect_sorted_rows(
        stored_df, "id", "event_id", "after_data", "schema_version"
    ) == [(1, "a", None, 1)]
    assert store_events(
        batch_df, EventLog(spark, f"{tmp_path}/log"), f"{tmp_path}/rejected", clock
    ).isEmpty()
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "arrival_no", "violation"
    )
    assert rejected_rows == [(1, "event_id_too_long"), (2, "malformed_after_data")]


def test_dead_letter_redrive_is_idempotent(spark, tmp_path):
    ingestor = EventIngestor(
        EventLog(spark, f"{tmp_path}/log"), f"{tmp_path}/dead", clock
    )
    envelopes = [
        make_envelope(1, "a", " update"),
        make_envelope(2, "a", "insert"),
        make_envelope(3, "b", "read"),
    ]
    ingestor.accept(make_envelopes_df(spark, *envelopes))
    first_outcomes, second_outcomes = (
        collect_sorted_rows(ingestor.redrive(), "arrival_no", "outcome")
        for _ in range(2)
    )
    assert first_outcomes == [(1, "resubmitted"), (2, "duplicate"), (3, "still_dead")]
    assert second_outcomes == [(3, "still_dead")]
    assert collect_sorted_rows(ingestor.log.stored(), "event_id", "operation") == [
        ("a", "UPDATE")
    ]
    assert collect_sorted_rows(ingestor.dead_letters(), "operation", "reason") == [
        ("read", "unknown_operation")
    ]
