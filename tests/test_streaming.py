"""Test the streaming jobs batch by batch with late events, replayed batches and batch boundary edge cases."""

import re

import pytest

from rowtide.functions.instants import MINUTE
from rowtide.model import ATTEMPT_SCHEMA, TOPIC_SCHEMA
from rowtide.operators.envelope import to_messages
from rowtide.storage import workspace
from rowtide.storage.tables import TOMBSTONE_COLUMN
from rowtide.streaming.debounce import ChangeSessionizer
from rowtide.streaming.replication import TopicReplica
from rowtide.streaming.timelines import ChangeClassifier, RowHistory
from rowtide.streaming.transactions import TransactionAssembler
from rowtide.streaming.widening import WideningTable
from tests.builders import (
    make_event,
    make_df,
    make_log_df,
    timestamp_at_minute,
    make_records_df,
)
from tests.comparing import get_physical_plan, collect_sorted_rows


def apply_batches_with_replay(job, *batches):
    """Apply the batches in order, then replay the last one to simulate a restart before it was checkpointed."""
    for batch_no, batch in [*enumerate(batches), (len(batches) - 1, batches[-1])]:
        job.advance(batch, batch_no)


@pytest.fixture
def staged_plans(monkeypatch):
    """Record the physical plan of every DataFrame staged during the test."""
    plans, write_files = [], workspace.write_files
    monkeypatch.setattr(
        workspace,
        "write_files",
        lambda *args: plans.append(get_physical_plan(args[0])) or write_files(*args),
    )
    return plans


def get_batch_scan_columns(plans, batch_no):
    """Return the read schema of each scan of the given stored event batch."""
    return re.findall(
        rf"events/batch_no={batch_no}\].*?ReadSchema: (\S+)", "".join(plans), re.DOTALL
    )


def test_late_delete_reclassifies_next_event_as_insert(spark, tmp_path):
    job = ChangeClassifier(spark, str(tmp_path))
    on_time_events = make_log_df(
        spark, *(make_event(n, 1, 10 * n, after=str(n)) for n in (1, 2, 3))
    )
    apply_batches_with_replay(
        job, on_time_events, make_log_df(spark, make_event(4, 1, 15, "DELETE"))
    )
    assert collect_sorted_rows(
        job.read(), "id", "previous_id", "operation", "before_data"
    ) == [
        (1, None, "INSERT", None),
        (2, 4, "INSERT", None),
        (3, 2, "UPDATE", "2"),
        (4, 1, "DELETE", "1"),
    ]


def test_late_events_split_and_retract_row_versions(spark, tmp_path):
    job = RowHistory(spark, str(tmp_path))
    on_time_events = make_log_df(
        spark,
        make_event(1, 1, 0),
        make_event(2, 1, 20),
        make_event(3, 1, 20, "DELETE"),
        make_event(4, 2, 0),
    )
    apply_batches_with_replay(
        job,
        on_time_events,
        make_log_df(spark, make_event(5, 1, 10), make_event(6, 2, 0, "DELETE")),
    )
    assert collect_sorted_rows(
        job.read(), "event_id", "valid_from", "valid_to", "ended_by_delete"
    ) == [
        ("e1", timestamp_at_minute(0), timestamp_at_minute(10), False),
        ("e5", timestamp_at_minute(10), timestamp_at_minute(20), True),
    ]


@pytest.mark.parametrize("kind", [ChangeClassifier, RowHistory])
def test_in_order_events_do_not_trigger_history_reads(
    spark, tmp_path, monkeypatch, kind
):
    job = kind(spark, str(tmp_path))
    monkeypatch.setattr(
        job._events,
        "batches",
        lambda batch_numbers: pytest.fail(f"batches {batch_numbers} were read"),
    )
    for batch_no in range(3):
        job.advance(
            make_log_df(
                spark,
                make_event(2 * batch_no, 1, batch_no),
                make_event(2 * batch_no + 1, 2, batch_no),
            ),
            batch_no,
        )
    assert job.read().count() == 6


def test_adjacent_event_lookup_scans_batch_once_without_copying(
    spark, tmp_path, staged_plans
):
    job = ChangeClassifier(spark, str(tmp_path))
    job.advance(make_log_df(spark, make_event(1, 1, 10), make_event(2, 2, 10)), 0)
    job.advance(make_log_df(spark, make_event(3, 1, 5), make_event(4, 2, 20)), 1)
    assert collect_sorted_rows(job.read(), "id", "previous_id") == [
        (1, 3),
        (2, None),
        (3, None),
        (4, 2),
    ]
    [read_schema] = get_batch_scan_columns(staged_plans, 1)
    assert "after_data" not in read_schema


def test_hot_key_with_tied_timestamps_is_versioned_without_copying_batch(
    spark, tmp_path, tiny_slices, staged_plans
):
    job = RowHistory(spark, str(tmp_path))
    # Ten events share each timestamp, which exceeds the slice size.
    job.advance(
        make_log_df(
            spark,
            *(
                make_event(n, 1, n // 10, "DELETE" if n in (10, 29) else "UPSERT")
                for n in range(50)
            ),
        ),
        0,
    )
    assert not get_batch_scan_columns(staged_plans, 0)
    job.advance(
        make_log_df(spark, make_event(50, 1, 0.5), make_event(51, 1, 4, "DELETE")), 1
    )
    assert collect_sorted_rows(
        job.read(), "event_id", "valid_from", "valid_to", "ended_by_delete"
    ) == [
        ("e19", timestamp_at_minute(1), timestamp_at_minute(2), True),
        ("e39", timestamp_at_minute(3), timestamp_at_minute(4), True),
        ("e50", timestamp_at_minute(0.5), timestamp_at_minute(1), False),
        ("e9", timestamp_at_minute(0), timestamp_at_minute(0.5), False),
    ]
    [read_schema] = get_batch_scan_columns(staged_plans, 1)
    assert "after_data" not in read_schema


def test_late_event_at_gap_boundary_merges_two_sessions(spark, tmp_path):
    job = ChangeSessionizer(spark, str(tmp_path), 5 * MINUTE)
    on_time_events = make_log_df(
        spark, make_event(1, 1, 0), make_event(2, 1, 10), make_event(3, 1, 15.001)
    )
    apply_batches_with_replay(
        job, on_time_events, make_log_df(spark, make_event(4, 1, 5))
    )
    assert collect_sorted_rows(
        job.read(), "burst_start", "n_events", "last_event_id"
    ) == [
        (timestamp_at_minute(0), 3, "e2"),
        (timestamp_at_minute(15.001), 1, "e3"),
    ]


def test_changes_are_buffered_until_commit_and_emitted_once(spark, tmp_path):
    first_batch = make_records_df(spark, (1, 7, "I"), (2, 8, "I"), (3, 9, "I"))
    TransactionAssembler(spark, str(tmp_path)).advance(first_batch, 0)
    restarted_job = TransactionAssembler(spark, str(tmp_path))
    assert restarted_job.released().isEmpty()
    apply_batches_with_replay(
        restarted_job,
        first_batch,
        make_records_df(spark, (1, 7, "I"), (4, 7, "U"), (5, 7, "C"), (6, 8, "R")),
    )
    assert collect_sorted_rows(restarted_job.released(), "lsn", "commit_lsn") == [
        (1, 5),
        (4, 5),
    ]
    assert collect_sorted_rows(restarted_job.read(), "txid", "outcome") == [
        (7, "committed"),
        (8, "rolled_back"),
        (9, "open"),
    ]


def test_rollback_after_commit_emits_tombstone(spark, tmp_path):
    job = TransactionAssembler(spark, str(tmp_path))
    apply_batches_with_replay(
        job,
        make_records_df(spark, (1, 7, "I"), (2, 7, "C")),
        make_records_df(spark, (3, 7, "R")),
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/released/changes"), "lsn", TOMBSTONE_COLUMN
    ) == [(1, False), (1, True)]
    assert collect_sorted_rows(job.read(), "outcome", "n_changes", "n_released") == [
        ("rolled_back", 1, 0)
    ]


def test_field_type_change_adds_column_without_casting_values(spark, tmp_path):
    table = WideningTable(spark, str(tmp_path), "items")
    batches = [
        make_log_df(spark, make_event(n, 1, n, after=image))
        for n, image in enumerate([{"a": 1}, {"a": "2", "b": True}])
    ]
    apply_batches_with_replay(table, *batches)
    assert collect_sorted_rows(table.read()) == [
        (0, 1, None, None),
        (1, None, "2", True),
    ]
    assert collect_sorted_rows(table.read("a string, never bigint")) == [
        (0, None, None),
        (1, "2", None),
    ]
    assert collect_sorted_rows(table.schema_changes(), "batch_no", "column_name") == [
        (0, "a"),
        (1, "a_2"),
        (1, "b"),
    ]


def test_stale_message_does_not_restore_deleted_row_and_malformed_messages_are_quarantined(
    spark, tmp_path
):
    log = make_log_df(
        spark,
        make_event(1, 1, 9, "DELETE", before_data='{"id":1}'),
        make_event(2, 1, 3, after={"id": 1}),
    )
    delete_message, stale_message = (
        value for _, value in collect_sorted_rows(to_messages(log), "position", "value")
    )
    replica = TopicReplica(spark, str(tmp_path), "items", "id", "id bigint")
    apply_batches_with_replay(
        replica,
        make_df(
            spark, TOPIC_SCHEMA, [(0, 0, None, delete_message, timestamp_at_minute(0))]
        ),
        make_df(
            spark,
            TOPIC_SCHEMA,
            [
                (1, 0, None, stale_message, timestamp_at_minute(0)),
                (2, 0, None, "ping", timestamp_at_minute(0)),
            ],
        ),
    )
    assert replica.read().isEmpty()
    assert collect_sorted_rows(replica.quarantined(), "msg_value", "fault") == [
        ("ping", "malformed")
    ]
