import re
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from rowtide.storage import folders, workspace
from rowtide.storage.event_log import EventLog
from rowtide.storage.tables import TOMBSTONE_COLUMN, BatchTable, KeyedTable
from rowtide.storage.workspace import stage, temporary_stages
from tests.builders import clock, make_event, make_df, make_log_df, timestamp_at_minute
from tests.comparing import get_physical_plan, collect_sorted_rows


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(3))
    failing_batch = spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.append(failing_batch)
    assert table.numbers() == [0]
    assert (
        collect_sorted_rows(table.newest())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id")
        == [(0,), (1,), (2,)]
    )


def test_appending_same_batch_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for _ in range(2):
        table.append(spark.range(1), number=4)
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.read(before=4).isEmpty()


def test_append_raises_when_stream_restarts_from_batch_zero(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), number=4)
    with pytest.raises(ValueError, match="already past batch 0"):
        table.append(spark.range(1), number=0)


def test_append_rejects_batch_with_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        BatchTable(spark, str(tmp_path), "id bigint, label string").append(
            spark.range(1)
        )


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"], snapshot_every=2
    )
    for batch in (
        [(1, "a", False), (2, "b", False), (3, "c", False)],
        [(1, None, True)],
        [(2, None, False)],
    ):
        table.upsert(
            make_df(spark, f"key int, value string, {TOMBSTONE_COLUMN} boolean", batch)
        )
    assert collect_sorted_rows(table.read()) == [(2, None), (3, "c")]
    assert collect_sorted_rows(table.read(before=2)) == [(2, "b"), (3, "c")]
    assert collect_sorted_rows(
        table.read(before=1, matching=make_df(spark, "key int", [(1,)]))
    ) == [(1, "a")]
    point_lookup = table.read(matching=make_df(spark, "key bigint", [(3,)]))
    assert collect_sorted_rows(point_lookup) == [(3, "c")] and re.search(
        "PartitionFilters: .*key_bucket", get_physical_plan(point_lookup)
    )
    assert not any("changes/batch_no=0" in path for path in table.read().inputFiles())


def test_keyed_table_prunes_columns_and_includes_lookup_columns(spark, tmp_path):
    schema = "key int, value string, note string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    for batch in ([(1, "a", "x"), (None, "b", "x")], [(2, "c", "x")], [(1, None, "y")]):
        table.upsert(make_df(spark, schema, batch))
    values = table.read(columns=["value"])
    assert collect_sorted_rows(values) == [
        (None,),
        ("b",),
        ("c",),
    ] and "note" not in get_physical_plan(values)
    lookup = make_df(
        spark,
        "key int, tag string",
        [(1, "one"), (2, None), (3, "absent"), (None, "null")],
    )
    assert collect_sorted_rows(table.read(matching=lookup)) == [
        (1, None, "y", "one"),
        (2, "c", "x", None),
    ]


def test_compaction_interval_increases_as_table_grows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint", ["id"], snapshot_every=1, keeps_growing=True
    )
    for batch_no in range(8):
        table.upsert(spark.range(batch_no, batch_no + 1))
    assert folders.list_partition_numbers(
        spark, f"{tmp_path}/snapshots", "batch_no"
    ) == [0, 1, 2, 3, 4, 6]
    assert collect_sorted_rows(table.read()) == [(batch_no,) for batch_no in range(8)]
    assert {
        Path(path).parent.name
        for path in table.read().inputFiles()
        if "/changes/" in path
    } == {"batch_no=7"}


def test_list_children_preserves_special_characters(spark, tmp_path):
    names = ["a, b", "c\nd", "e%20f", "g=1"]
    assert (
        folders.list_children(spark, str(tmp_path))
        == folders.list_children(spark, f"{tmp_path}/absent")
        == []
    )
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(folders.list_children(spark, str(tmp_path))) == names


def test_staging_uses_checkpoint_dir_and_removes_only_temporary_stages(spark):
    def get_staging_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    persistent_dir = get_staging_dir(stage(spark.range(1)))
    with temporary_stages(spark):
        temporary_dir = get_staging_dir(stage(spark.range(1)))
    assert (
        persistent_dir.parent
        == temporary_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert persistent_dir.exists() and not temporary_dir.exists()


def test_log_keeps_first_event_per_event_id_and_continues_id_sequence(spark, tmp_path):
    log = EventLog(
        spark,
        str(tmp_path),
        inherited=make_log_df(spark, make_event(40, 1, 0, event_id="old")),
    )
    batch = make_log_df(
        spark,
        make_event(1, 1, 9, event_id="old"),
        make_event(2, 2, 3, event_id="twice", after="2"),
        make_event(3, 2, 2, event_id="twice", after="1"),
        make_event(4, 3, 1, event_id="once"),
    )
    appended = log.append(batch, clock(), content_ids=False)
    assert collect_sorted_rows(appended, "id", "event_id", "after_data") == [
        (41, "once", None),
        (42, "twice", "1"),
    ]
    assert log.append(batch, clock(), content_ids=False).isEmpty()
    assert collect_sorted_rows(log.stored(), "id", "created_at") == [
        (40, timestamp_at_minute(1)),
        (41, clock()),
        (42, clock()),
    ]


def test_ids_have_no_gaps_or_duplicates_after_task_retries(
    spark, tmp_path, tiny_slices
):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 3)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            yield batch.slice(3)

    events = make_log_df(
        spark, *(make_event(n, n, 0, event_id=f"e{n % 60:02}") for n in range(90))
    )
    appended = EventLog(spark, str(tmp_path)).append(
        events.mapInArrow(fail_on_first_attempt, events.schema), clock()
    )
    assert collect_sorted_rows(appended, "id", "event_id") == [
        (n + 1, f"e{n:02}") for n in range(60)
    ]


def test_sliced_append_scans_log_once_with_partition_pruning(
    spark, tmp_path, tiny_slices, monkeypatch
):
    log = EventLog(spark, str(tmp_path))
    plans = []
    write_files = workspace.write_files
    log.append(make_log_df(spark, *(make_event(n, n, n) for n in range(50))), clock())
    monkeypatch.setattr(
        workspace,
        "write_files",
        lambda *args: plans.append(get_physical_plan(args[0])) or write_files(*args),
    )
    appended = log.append(
        make_log_df(spark, *(make_event(n, n, n) for n in range(40, 100))), clock()
    )
    assert collect_sorted_rows(appended, "id", "event_id") == [
        (n + 1, f"e{n}") for n in range(50, 100)
    ]
    [filters] = re.findall(rf"Location: .*{tmp_path.name}.*\n(.*)", "".join(plans))
    assert re.match("PartitionFilters: .*table_bucket.*source_period", filters)


def test_append_to_large_log_does_not_list_or_read_existing_batches(
    spark, tmp_path, monkeypatch
):
    EventLog(spark, str(tmp_path)).append(
        make_log_df(spark, make_event(1, 1, 0)), clock()
    )
    for batch_no in range(1, 5000):
        (tmp_path / f"events/batch_no={batch_no}").mkdir()
        shutil.copy(
            tmp_path / "events/batch_no=0/_peaks.json",
            tmp_path / f"events/batch_no={batch_no}",
        )
        # Write invalid Parquet so that any attempt to read it fails.
        (tmp_path / f"events/batch_no={batch_no}/part.parquet").write_text(
            "not Parquet"
        )
    accessed_paths, locate = [], folders.locate
    monkeypatch.setattr(
        folders,
        "locate",
        lambda session, path: accessed_paths.append(path) or locate(session, path),
    )
    appended = EventLog(spark, str(tmp_path)).append(
        make_log_df(spark, make_event(2, 1, 1)), clock()
    )
    assert collect_sorted_rows(appended, "id") == [(2,)]
    assert (
        f"{tmp_path}/events" not in accessed_paths
        and sum(str(tmp_path) in path for path in accessed_paths) < 50
    )


def test_publish_marks_overwrite_timestamp_and_are_isolated_per_sink(spark, tmp_path):
    log = EventLog(
        spark,
        str(tmp_path),
        inherited=make_log_df(spark, make_event(1, 1, 0), make_event(2, 1, 0)),
    )
    for minute in (9, 5):
        marks = [
            (1, "e1", timestamp_at_minute(minute)),
            (99, "unknown", timestamp_at_minute(minute)),
        ]
        log.marks("a").add(
            make_df(spark, "id bigint, event_id string, published_at timestamp", marks)
        )
    assert collect_sorted_rows(log.read("a"), "id", "published", "published_at") == [
        (1, True, timestamp_at_minute(5)),
        (2, False, None),
    ]
    assert log.read("b").where("published").isEmpty()
