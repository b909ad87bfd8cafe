"""Tests for rebuilding, reconciling and transforming tables from their change events."""

import hashlib
import json
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, raise_error

from rowtide.jobs.archive import LogArchive, verify_restored
from rowtide.jobs.mirror import lossless_type, mirror_tables
from rowtide.jobs.replica import Replica
from rowtide.jobs.views import AggregateView, JoinView
from rowtide.operators import changes, outbox, snapshots, state
from rowtide.operators.evolution import infer_schema_versions, assign_schema_versions
from rowtide.operators.relations import ForeignKey
from rowtide.plans.shop import LAST_WEEK_START, Shop
from rowtide.plans.upkeep import archive_and_restore_log
from rowtide.sources.table import SourceTable
from tests.builders import (
    ITEMS,
    clock,
    make_event,
    make_df,
    items,
    make_log_df,
    timestamp_at_minute,
)
from tests.comparing import collect_sorted_rows


def append_events(log, events):
    return log.unionByName(
        events.withColumn("id", lit(10**15)), allowMissingColumns=True
    )


def test_classifies_upsert_delete_delete_upsert_sequence(spark):
    operations = ["UPSERT", "DELETE", "DELETE", "UPSERT"]
    log = make_log_df(
        spark,
        *(
            make_event(n, 1, 0, operation, "{}")
            for n, operation in enumerate(operations)
        ),
    )
    assert collect_sorted_rows(
        changes.classify_changes(log), "id", "operation", "before_data", "after_data"
    ) == [
        (0, "INSERT", None, "{}"),
        (1, "DELETE", "{}", None),
        (2, "DELETE", None, None),
        (3, "INSERT", None, "{}"),
    ]


def test_audit_trail_compares_values_and_ignores_json_formatting(spark):
    log = make_log_df(
        spark,
        make_event(
            1, 1, 0, after='{"n":1,"same":{"a":1.50,"b":"é"},"big":1.0E7,"gone":null}'
        ),
        make_event(
            2,
            1,
            1,
            after='{"n":"1","same":{"b":"\\u00e9", "a":1.5},"big":10000000,"new":{"z":null,"y":[1]}}',
        ),
    )
    audit_trail = changes.build_audit_trail(log).where("id = 2")
    assert collect_sorted_rows(audit_trail, "field_name", "old_value", "new_value") == [
        ("n", "1", "1"),
        ("new", None, '{"y":[1],"z":null}'),
    ]


def test_formatting_and_watermark_changes_are_noops_but_new_null_field_is_not(spark):
    images = [
        '{"a":100,"b":[1],"updated_at":1}',
        '{"updated_at":2,"b":[ 1.0],"a":1e2}',
        '{"a":100,"b":[1],"c":null}',
    ]
    log = make_log_df(
        spark, *(make_event(n, 1, n, after=image) for n, image in enumerate(images))
    )
    assert collect_sorted_rows(
        changes.suppress_noop_changes(log), "id", "n_suppressed"
    ) == [(0, 1), (2, 0)]


def test_diff_snapshots_requires_primary_key(spark):
    with pytest.raises(ValueError, match="without a primary key"):
        snapshots.diff_snapshots(
            items(spark), items(spark), SourceTable("counts"), clock()
        )


def test_reconciliation_repairs_log_when_source_clock_is_ahead(spark):
    source_rows = items(
        spark, (1, "edited", timestamp_at_minute(1)), (2, "missed", None)
    )
    log = make_log_df(
        spark,
        make_event(1, 1, 99, after={"label": "stale"}),
        make_event(2, 3, 1, after={"label": "deleted"}),
    )

    def reconcile(events):
        return snapshots.reconcile_with_log(
            source_rows, events, ITEMS, ["label"], timestamp_at_minute(10), clock()
        )

    assert collect_sorted_rows(reconcile(log), "finding") == [
        ("deleted",),
        ("differs",),
        ("missing",),
    ]
    assert reconcile(append_events(log, reconcile(log))).isEmpty()


def test_compensating_events_restore_non_conflicting_rows(spark):
    initial_events = [
        make_event(1, 1, 0, after={"n": 1}),
        make_event(2, 2, 0, after={"n": 2}),
    ]
    events_to_undo = [
        make_event(3, 1, 10, "DELETE"),
        make_event(4, 2, 10, after={"n": 0}),
        make_event(5, 3, 10, after={"n": 0}),
    ]
    log = make_log_df(
        spark, *initial_events, *events_to_undo, make_event(6, 2, 20, after={"n": 9})
    )
    compensated_log = append_events(
        log,
        state.build_compensating_events(
            state.plan_undo(log, timestamp_at_minute(10), timestamp_at_minute(20)),
            clock(),
        ),
    )
    assert collect_sorted_rows(
        state.materialize(compensated_log, "n bigint"), "row_key", "fields.n"
    ) == [('{"id":1}', 1), ('{"id":2}', 9)]


def test_merge_changes_is_idempotent(spark):
    restored = snapshots.restore_export(
        items(spark, *((n, "old", None) for n in (1, 2, 3, 3))), ITEMS, ["label"]
    )
    log = make_log_df(
        spark,
        make_event(1, 1, 5, "DELETE"),
        make_event(2, 2, 5, after={"label": "b"}),
        make_event(3, 4, 5, after={}),
    )
    merged = snapshots.merge_changes(restored, log, ITEMS, timestamp_at_minute(0))
    assert collect_sorted_rows(merged, "label", "outcome") == [
        (None, "inserted"),
        ("b", "updated"),
        ("old", "kept"),
    ]
    assert collect_sorted_rows(
        snapshots.merge_changes(merged, log, ITEMS, timestamp_at_minute(0))
    ) == collect_sorted_rows(merged)


def test_compaction_preserves_latest_state_and_is_idempotent(spark, awkward_dir):
    log = Shop(spark, awkward_dir).log()
    compacted = outbox.compact(log, LAST_WEEK_START)
    assert (
        compacted.count()
        == outbox.compact(compacted, LAST_WEEK_START).count()
        < log.count()
    )
    assert collect_sorted_rows(
        state.get_latest_events(compacted), *log.columns
    ) == collect_sorted_rows(state.get_latest_events(log), *log.columns)


def test_deleted_row_is_restored_only_by_newer_change(spark, tmp_path):
    replica = Replica(spark, str(tmp_path), "items", "n bigint")
    replica.advance(
        make_log_df(spark, make_event(1, 1, 5, "DELETE"), make_event(2, 2, 5, "DELETE"))
    )
    replica.advance(
        make_log_df(
            spark,
            make_event(3, 1, 4, after={"n": 1}),
            make_event(4, 2, 6, after={"n": 2}),
        )
    )
    assert collect_sorted_rows(replica.live(), "fields.n") == [(2,)]


def test_aggregate_view_does_not_double_count_batch_replayed_after_restart(
    spark, tmp_path
):
    first_batch = make_log_df(
        spark,
        make_event(1, 1, 0, after={"kind": "a", "n": 5}),
        make_event(2, 2, 0, after={"kind": "b"}),
    )
    second_batch = make_log_df(spark, make_event(3, 1, 1, after={"kind": None, "n": 7}))
    for batch_no, batch in ((0, first_batch), (1, second_batch), (1, second_batch)):
        view = AggregateView(spark, str(tmp_path), "items", "kind string", "n")
        view.advance(batch, batch_no)
    assert collect_sorted_rows(view.read()) == [(None, 1, 7, 7.0), ("b", 1, None, None)]


def test_join_view_propagates_parent_change_to_all_children(spark, tmp_path):
    def make_owner_event(log_id, key, minute, *args):
        return make_event(log_id, key, minute, *args, table_name="owners")

    view = JoinView(
        spark,
        str(tmp_path),
        ForeignKey("items", "owner", "owners"),
        "owner bigint",
        "name string",
    )
    child_events = [
        make_event(n, n, 0, after={"owner": parent_id})
        for n, parent_id in ((1, 1), (2, 1), (3, 2))
    ]
    view.advance(
        make_log_df(
            spark, *child_events, make_owner_event(4, 1, 0, "UPSERT", {"name": "x"})
        ),
        0,
    )
    view_changes = view.advance(
        make_log_df(
            spark,
            make_owner_event(5, 1, 1, "DELETE"),
            make_owner_event(6, 2, 1, "UPSERT", {"name": "y"}),
        ),
        1,
    )
    assert collect_sorted_rows(view_changes, "operation", "name") == [
        ("DELETE", "x"),
        ("DELETE", "x"),
        ("INSERT", "y"),
    ]
    assert collect_sorted_rows(view.read()) == [('{"id":3}', 2, "y")]


@pytest.mark.parametrize(
    ("seen", "chosen"),
    [
        ({"void"}, "string"),
        ({"void", "bigint"}, "bigint"),
        ({"bigint", "decimal(3,2)"}, "decimal(21,2)"),
        ({"bigint", "decimal(30,30)"}, "variant"),
        ({"bigint", "double"}, "variant"),
        ({"bigint", "string"}, "variant"),
        ({"bigint", "json"}, "json"),
    ],
)
def test_mirror_infers_lossless_column_type(spark, seen, chosen):
    assert collect_sorted_rows(
        make_df(spark, "seen string", zip(seen)).agg(lossless_type(col("seen")))
    ) == [(chosen,)]


def test_mirror_preserves_column_names_and_values(spark, tmp_path):
    log = make_log_df(
        spark,
        make_event(1, 1, 0, after={"a.b c": 1, "": 1}),
        make_event(2, 2, 0, after={"a.b c": 0.25, "": "1"}),
    )
    mirror_tables(log, str(tmp_path))
    mirrored = spark.read.parquet(f"{tmp_path}/tables/items").selectExpr(
        "`a.b c`", "to_json(``)"
    )
    assert collect_sorted_rows(mirrored) == [
        (Decimal("0.25"), '"1"'),
        (Decimal(1), "1"),
    ]


def test_schema_versions_are_assigned_by_column_set(spark):
    images = [{"a": 1}, {"b": None, "a": 1}, {"a": "again"}, None]
    log = make_log_df(
        spark,
        *(
            make_event(n, 1, n, after=image, schema_version=9)
            for n, image in enumerate(images)
        ),
    )
    assert collect_sorted_rows(
        assign_schema_versions(log, infer_schema_versions(log)), "id", "schema_version"
    ) == list(enumerate([1, 2, 1, 9]))


def test_reexport_overwrites_only_matching_day_partition(spark, tmp_path):
    unaffected_events = [
        make_event(1, 1, 0.00000005, after='{"note":"é\\n"}\n'),
        make_event(2, 1, 1440, table_name="a/b*"),
    ]
    archive = LogArchive(spark, str(tmp_path))
    archive.export(
        make_log_df(
            spark, *unaffected_events, make_event(3, 1, 1441), make_event(4, 1, 1442)
        )
    )
    archive.export(make_log_df(spark, make_event(4, 1, 1442, published=True)))
    assert collect_sorted_rows(archive.restore()) == collect_sorted_rows(
        make_log_df(spark, *unaffected_events, make_event(4, 1, 1442, published=True))
    )


def test_reexport_repairs_corrupt_day_partition(spark, tmp_path):
    first_event = make_event(1, 1, 0, table_name="a b/%")
    second_event = make_event(2, 1, 1440)
    archive = LogArchive(spark, str(tmp_path))
    assert archive.restore().isEmpty()
    for _ in range(2):
        archive.export(make_log_df(spark, first_event, second_event))
    # Corrupt the partition with a truncated JSON record.
    [partition_dir] = tmp_path.glob("export=1/*/day=2024-01-01")
    (partition_dir / "damaged.json").write_text('{"id":1,"event_')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        archive.restore().write.format("noop").mode("append").save()

    archive.export(make_log_df(spark, first_event))
    restored = archive.restore()
    assert collect_sorted_rows(restored.where("id > 0")) == collect_sorted_rows(
        make_log_df(spark, first_event, second_event)
    )
    assert not any("/export=0/" in path for path in restored.inputFiles())


def test_verify_restored_rejects_value_in_wrong_column(spark):
    original = make_log_df(spark, make_event(1, 1, 0, row_key="x"))
    restored = make_log_df(spark, make_event(1, None, 0, before_data="x"))
    with pytest.raises(ValueError, match="differs for table 'items' on 2024-01-01"):
        verify_restored(original, restored)


def test_intact_archive_is_verified_without_rereading_original(spark, tmp_path):
    duplicate_event = make_event(1, 1, 0, after="é\n")
    log = make_log_df(
        spark,
        duplicate_event,
        duplicate_event,
        make_event(2, None, 0, table_name=None),
        make_event(3, 1, 0, source_timestamp=None),
    )
    archive = LogArchive(spark, str(tmp_path))
    fingerprint = archive.export(log)
    unreadable_log = log.where(raise_error("the original was read again").isNull())
    summary = verify_restored(unreadable_log, archive.restore(), fingerprint)
    assert collect_sorted_rows(summary) == collect_sorted_rows(
        verify_restored(log, archive.restore())
    )
    assert collect_sorted_rows(summary, "table_name", "n_events") == [
        (None, 1),
        ("items", 1),
        ("items", 2),
    ]


@pytest.mark.parametrize(
    "replacement",
    [
        [],
        [make_event(2, 1, 1440)] * 2,
        [make_event(2, 1, 1440, after="")],
        [make_event(2, 1, 2880)],
    ],
    ids=["lost", "repeated", "changed", "moved"],
)
def test_fingerprint_detects_single_event_mismatch_in_restored_log(
    spark, tmp_path, replacement
):
    log = make_log_df(spark, make_event(1, 1, 0), make_event(2, 1, 1440))
    fingerprint = LogArchive(spark, str(tmp_path)).export(log)
    with pytest.raises(ValueError, match="differs for table 'items' on 2024-01-0[23]"):
        verify_restored(
            log, make_log_df(spark, make_event(1, 1, 0), *replacement), fingerprint
        )


def test_empty_log_is_archived_and_restored(spark, tmp_path):
    make_log_df(spark).write.parquet(f"{tmp_path}/cdc_events.parquet")
    assert archive_and_restore_log(spark, str(tmp_path)).isEmpty()
