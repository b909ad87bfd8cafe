"""Validate every plan on the edge-case tables against SQL, a brute-force reference or its documented error bounds."""

import json
from bisect import bisect_left, bisect_right
from concurrent.futures import wait

import pyarrow.parquet as pq
import pytest

from rowtide.plans import (
    capture,
    delivery,
    monitoring,
    monitoring_sql,
    streams,
    transactions,
    upkeep,
    upkeep_sql,
)
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.stated_results import EXPECTED_RESULT_QUERIES


def name_of(function):
    return function.__name__


def index_by_key(table, *columns):
    return {tuple(row[name] for name in columns): row for row in table.to_pylist()}


@pytest.mark.parametrize("plan", EXPECTED_RESULT_QUERIES, ids=name_of)
def test_plan_matches_reference_sql(plan, awkward_result, awkward_dir):
    expected = run_sql(awkward_dir, EXPECTED_RESULT_QUERIES[plan])
    assert expected.num_rows
    assert_same_rows(
        awkward_result.to_pylist(), expected.to_pylist(), expected.column_names
    )


@pytest.mark.parametrize(
    ("plan", "slow_version"),
    [
        (transactions.rebuild_from_partial_images, brute_force.replayed_rows),
        (transactions.key_change_lineage, brute_force.key_chains),
        (transactions.transaction_groups, brute_force.conflict_groups),
        (transactions.transaction_waves, brute_force.conflict_waves),
    ],
    ids=name_of,
)
def test_plan_matches_brute_force(plan, slow_version, awkward_result, awkward_dir):
    expected = slow_version(
        pq.read_table(f"{awkward_dir}/wal_records.parquet").to_pylist()
    )
    assert expected
    assert_same_rows(awkward_result.to_pylist(), expected, awkward_result.column_names)


@pytest.mark.parametrize("plan", [monitoring.approx_changed_keys], ids=name_of)
def test_approx_distinct_key_counts_are_within_five_percent(
    plan, awkward_result, awkward_dir
):
    estimated = index_by_key(awkward_result, "table_name", "source_date")
    exact = index_by_key(
        run_sql(awkward_dir, monitoring_sql.EXACT_CHANGED_KEYS),
        "table_name",
        "source_date",
    )
    assert estimated.keys() == exact.keys()
    for day, expected in exact.items():
        assert estimated[day]["n_events"] == expected["n_events"]
        for name in ("keys_day", "keys_week"):
            assert estimated[day][name] == pytest.approx(
                expected[name], rel=0.05, abs=2
            )


@pytest.mark.parametrize("plan", [monitoring.approx_lag_percentiles], ids=name_of)
def test_approx_percentiles_are_observed_lags_within_rank_tolerance(
    plan, awkward_result, awkward_dir
):
    estimated = index_by_key(awkward_result, "table_name", "stage")
    exact = index_by_key(
        run_sql(awkward_dir, monitoring_sql.SORTED_LAGS), "table_name", "stage"
    )
    assert estimated.keys() == exact.keys()
    for stage, row in estimated.items():
        lags = exact[stage]["lags"]
        assert (row["n_lags"], row["max_us"]) == (len(lags), lags[-1])
        tolerance = 0.002 * len(lags) + 1
        for name, quantile in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            min_rank = bisect_left(lags, row[name]) + 1
            max_rank = bisect_right(lags, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance


@pytest.mark.parametrize("plan", [monitoring.approx_hot_keys], ids=name_of)
def test_approx_hot_keys_include_frequent_keys_and_exclude_rare_keys(
    plan, awkward_result, awkward_dir
):
    reported = index_by_key(awkward_result, "table_name", "row_key")
    exact = index_by_key(
        run_sql(awkward_dir, monitoring_sql.EVENTS_PER_KEY), "table_name", "row_key"
    )
    assert {
        key
        for key, row in exact.items()
        if row["n_events"] >= 0.01 * row["table_events"]
    } <= reported.keys()
    for key, row in reported.items():
        half_percent = 0.005 * exact[key]["table_events"]
        assert row["table_events"] == exact[key]["table_events"]
        assert exact[key]["n_events"] >= half_percent
        assert abs(row["est_events"] - exact[key]["n_events"]) <= half_percent


@pytest.mark.parametrize("plan", [upkeep.sample_key_histories], ids=name_of)
def test_sample_contains_full_histories_for_ten_percent_of_keys(
    plan, awkward_result, awkward_dir
):
    sample = awkward_result
    log = run_sql(awkward_dir, upkeep_sql.HISTORY_LENGTHS)
    sampled_keys, all_keys = (
        index_by_key(rows, "table_name", "row_key").keys() for rows in (sample, log)
    )
    expected = [
        row
        for row in log.to_pylist()
        if (row["table_name"], row["row_key"]) in sampled_keys
    ]
    assert_same_rows(sample.to_pylist(), expected, log.column_names)
    for table in {table for table, _ in all_keys}:
        n_sampled, n_keys = (
            sum(name == table for name, _ in keys) for keys in (sampled_keys, all_keys)
        )
        assert abs(n_sampled - n_keys / 10) <= 1.5 * n_keys**0.5 + 1


@pytest.mark.parametrize("plan", [capture.capture_to_log], ids=name_of)
def test_captured_events_have_new_ids_and_full_row_images(
    plan, awkward_result, awkward_dir
):
    events = awkward_result.to_pylist()
    log = pq.read_table(f"{awkward_dir}/cdc_events.parquet").to_pydict()
    first_id = max(log["id"]) + 1
    assert sorted(event["id"] for event in events) == list(
        range(first_id, first_id + len(events))
    )
    event_ids = {event["event_id"] for event in events if len(event["event_id"]) == 36}
    assert len(event_ids - set(log["event_id"])) == len(events)
    for event in events:
        columns = pq.read_schema(
            f"{awkward_dir}/source_{event['table_name']}.parquet"
        ).names
        assert list(json.loads(event["after_data"])) == sorted(columns)


@pytest.mark.parametrize("plan", [streams.relay_stream], ids=name_of)
def test_relay_resends_only_batch_that_crashed_before_being_marked_published(
    plan, awkward_result
):
    delivery_counts = [
        row["n_copies"]
        for row in awkward_result.sort_by("id").to_pylist()
        if row["was_sent"]
    ]
    assert set(delivery_counts) == {1, 2} and delivery_counts == sorted(
        delivery_counts, reverse=True
    )


@pytest.mark.parametrize("plan", [streams.stream_fan_out], ids=name_of)
def test_only_failed_sink_receives_duplicates(plan, awkward_result):
    delivery_counts = index_by_key(awkward_result, "sink", "n_copies").keys()
    assert delivery_counts == {("kafka", 1), ("audit", 1), ("search", 1), ("search", 2)}


@pytest.mark.parametrize(
    ("plan", "outages"),
    [
        (delivery.capture_and_relay, ["FolderSink.publish"]),
        (streams.capture_stream, ["OffsetStore.advance"]),
        (streams.relay_stream, ["FolderSink.publish", "Marks.add"]),
    ],
    ids=["service", "capture", "relay"],
)
def test_all_injected_failures_are_triggered(
    spark, shop_dir, running_plans, caplog, plan, outages
):
    wait(running_plans.values())
    with caplog.at_level("INFO", "rowtide.plans.drills"):
        plan(spark, shop_dir)
    assert [
        record.message.split()[0]
        for record in caplog.records
        if record.name == "rowtide.plans.drills"
    ] == outages
