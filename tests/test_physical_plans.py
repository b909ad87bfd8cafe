"""Physical plan checks for the main operators: predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from rowtide.plans import capture, changes, delivery, monitoring, schemas, tables
from tests.comparing import get_physical_plan


def name_of(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    ("plan", "pushed"),
    [
        (capture.poll_page, "GreaterThan(updated_at"),
        (delivery.pending_events, "EqualTo(published,"),
        (delivery.filter_events, "EqualTo(operation,UPDATE)"),
        (tables.state_as_of, "EqualTo(table_name,accounts)"),
        (changes.net_changes, "LessThanOrEqual(source_timestamp"),
    ],
    ids=name_of,
)
def test_filters_are_pushed_down(spark, shop_dir, plan, pushed):
    assert any(
        pushed in line
        for line in re.findall(
            "PushedFilters: .*", get_physical_plan(plan(spark, shop_dir))
        )
    )


@pytest.mark.parametrize(
    ("plan", "n_shuffles"),
    [
        (delivery.pending_events, 0),
        (schemas.transform_events, 0),
        (changes.classify_changes, 1),
        (changes.audit_trail, 1),
        (changes.net_changes, 1),
        (tables.state_as_of, 1),
        (monitoring.approx_hot_keys, 1),
        (monitoring.backlog_over_time, 2),
    ],
    ids=name_of,
)
def test_plans_have_expected_shuffle_count_and_no_python_udfs_or_cross_joins(
    spark, shop_dir, plan, n_shuffles
):
    physical_plan = get_physical_plan(plan(spark, shop_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan, re.MULTILINE)) == n_shuffles
    )
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", physical_plan)


@pytest.mark.parametrize(
    "plan", [monitoring.capture_metrics, monitoring.late_arrival_profile], ids=name_of
)
def test_metrics_do_not_read_row_images(spark, shop_dir, plan, tiny_slices):
    assert "after_data" not in get_physical_plan(plan(spark, shop_dir))


def test_splitting_hot_keys_shuffles_events_only_once(spark, shop_dir, tiny_slices):
    physical_plan = get_physical_plan(changes.classify_changes(spark, shop_dir))
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", physical_plan, re.MULTILINE
    )
    assert len(exchange_inputs) > 1
    assert sum(bool(re.search(r"\bid#", columns)) for columns in exchange_inputs) == 1
