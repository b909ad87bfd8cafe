"""Check that the skew-safe primitives match their standard equivalents and split hot keys."""

import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    first,
    lag,
    last,
    lead,
    row_number,
    sort_array,
    struct,
)

from rowtide.model import RECORD_SCHEMA
from rowtide.operators.conflicts import assign_replay_levels
from rowtide.scaling import graphs
from rowtide.scaling import ordered as folds
from rowtide.scaling.graphs import (
    connected_components,
    follow_chains,
    compute_longest_paths,
)
from rowtide.scaling.joins import lookup_join
from rowtide.scaling.slices import MIN_SLICE_ROWS_CONF, SLICE_COLUMN, slice_groups
from rowtide.storage import workspace
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows

EDGE_SCHEMA = "source bigint, target bigint"


@pytest.fixture
def skewed(spark):
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdefghijkl")
    rows = [
        (rng.choice(keys), rng.randrange(5), n, rng.choice([None] * 4 + [n % 17]))
        for n in range(300)
    ]
    return make_df(spark, "key string, time int, id bigint, value bigint", rows)


@pytest.fixture
def staged_plans(spark, monkeypatch):
    """Record the physical plan of every DataFrame staged during the test."""
    plans, write_files = [], workspace.write_files

    def record_plan_and_write(df, *args):
        if df.sparkSession is spark:
            plans.append(get_physical_plan(df))
        write_files(df, *args)

    monkeypatch.setattr(workspace, "write_files", record_plan_and_write)
    return plans


def get_broadcast_join_keys(plans):
    return set(
        re.findall(r"BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)", "\n".join(plans))
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_folds_match_native_window_functions(skewed, by, tiny_slices):
    window = Window.partitionBy(*by).orderBy("time", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "position": (folds.position(), row_number().over(window)),
        "filled": (
            folds.running_count(col("value").isNotNull()),
            count("value").over(window),
        ),
        "previous": (folds.previous_row("value"), lag(struct("value")).over(window)),
        "next": (folds.next_row("value"), lead(struct("value")).over(window)),
        "last_before": (
            folds.last_before("value"),
            last("value", True).over(preceding),
        ),
        "first_after": (
            folds.first_after("value"),
            first("value", True).over(following),
        ),
        "min_before": (folds.min_before("value"), F.min("value").over(preceding)),
        "max_before": (folds.max_before("value"), F.max("value").over(preceding)),
        "min_after": (folds.min_after("value"), F.min("value").over(following)),
        "max_after": (folds.max_after("value"), F.max("value").over(following)),
    }
    sliced = folds.annotate(
        skewed, by, ["time", "id"], **{name: fold for name, (fold, _) in cases.items()}
    )
    assert collect_sorted_rows(sliced) == collect_sorted_rows(
        skewed.withColumns({name: native for name, (_, native) in cases.items()})
    )


def test_hot_key_is_split_evenly_when_all_timestamps_are_equal(spark):
    df = spark.range(600_000).selectExpr(
        "id", "if(id < 200000, -1, id div 10) AS key", "0 AS time"
    )
    slice_sizes = (
        slice_groups(df, ["key"], ["time", "id"]).groupBy(SLICE_COLUMN, "key").count()
    )
    max_slice_size, n_hot_slices, n_other_slices = slice_sizes.agg(
        F.max("count"),
        count_if(col("key") == -1),
        count_if((col("key") >= 0) & (col(SLICE_COLUMN) >= 0)),
    ).first()
    assert max_slice_size < 40_000 and n_hot_slices >= 6 and n_other_slices == 0


def test_small_groups_are_not_split(spark):
    assert (
        slice_groups(
            spark.range(50_000).selectExpr("id", "id div 10 AS key"), ["key"], ["id"]
        )
        is None
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how, tiny_slices):
    lookup = make_df(
        spark,
        "key string, label string",
        [("hot", "h"), ("a", "a"), (None, "null"), ("unused", "u")],
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup, ["key"], "id", how)
    ) == collect_sorted_rows(skewed.join(lookup, "key", how))


def test_chains_of_any_length_resolve_to_terminal_vertex(spark):
    links = [(n, n + 1 if n < 20 else None, 2) for n in range(21)] + [(100, 19, 5)]
    chains = follow_chains(
        make_df(spark, "vertex bigint, next bigint, length int", links)
    )
    assert collect_sorted_rows(chains) == [(n, 20, 2 * (21 - n)) for n in range(21)] + [
        (100, 20, 9)
    ]


def test_connected_components_span_blocks(spark, tiny_slices):
    vertices = Random(1).sample(range(2**62, 2**62 + 1000), 240)
    path, star = vertices[:150], vertices[150:]
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star[1:]), (1, 2)]
    groups = connected_components(make_df(spark, EDGE_SCHEMA, edges)).groupBy(
        "component"
    )
    components = collect_sorted_rows(
        groups.agg(sort_array(collect_list("vertex")).alias("members")), "members"
    )
    assert sorted(members for (members,) in components) == sorted(
        [sorted(path), sorted(star), [1, 2]]
    )


def test_longest_path_spans_all_blocks_and_avoids_shortcut_edges(spark, tiny_slices):
    # Edges connect consecutive multiples of 3; each has a longer alternative through the two vertices in between.
    edges = [(n, n + 3) for n in range(0, 900, 3)] + [(n, n + 1) for n in range(900)]
    assert collect_sorted_rows(
        compute_longest_paths(make_df(spark, EDGE_SCHEMA, edges))
    ) == [(n, n) for n in range(1, 901)]


def test_depth_offset_propagates_across_all_blocks_of_linked_chains_in_one_pass(
    spark, monkeypatch
):
    # The odd chain starts ten levels deeper than the even chain and also depends on it at every vertex.
    edges = (
        [(n, n + 1) for n in range(-10, -1)]
        + [(-1, 1)]
        + [(n, n + 2) for n in range(4000)]
    )
    edges += [(n, n + 1) for n in range(0, 4000, 2)]
    session = spark.newSession()
    staged_dfs = []
    stage = graphs.stage
    session.conf.set(MIN_SLICE_ROWS_CONF, "200")
    monkeypatch.setattr(graphs, "stage", lambda df: staged_dfs.append(df) or stage(df))
    lengths = dict(
        collect_sorted_rows(compute_longest_paths(make_df(session, EDGE_SCHEMA, edges)))
    )
    assert [lengths[n] for n in range(1, 4002)] == [
        n // 2 + 10 * (n % 2) for n in range(1, 4002)
    ]
    assert (
        sum(
            df.sparkSession is session and "Pandas" in get_physical_plan(df)
            for df in staged_dfs
        )
        <= 3
    )


def test_replay_levels_broadcast_only_hot_keys_slice_summaries_and_truncations(
    spark, tiny_slices, staged_plans
):
    # The first transaction updates twenty rows; each of the others updates one of three rows.
    updates = [(0, row) for row in range(20)] + [
        (txid, txid % 3) for txid in range(1, 10)
    ]
    records = [
        (100 * txid + row, txid, "U", "items", str(row)) for txid, row in updates
    ]
    records += [(100 * txid + 99, txid, "C", None, None) for txid in range(10)]
    levels = assign_replay_levels(
        make_df(spark, RECORD_SCHEMA, [record + (None,) * 4 for record in records])
    )
    assert collect_sorted_rows(levels, "txid", "wave") == [
        (txid, (txid + 2) // 3 + 1) for txid in range(10)
    ]
    assert get_broadcast_join_keys([*staged_plans, get_physical_plan(levels)]) == {
        "_key",
        SLICE_COLUMN,
        "table_name",
    }


def test_follow_chains_uses_no_broadcast_joins(spark, staged_plans):
    links = [(n, n + 1 if n < 3 else None, 1) for n in range(4)]
    chains = follow_chains(
        make_df(spark, "vertex bigint, next bigint, length int", links)
    )
    assert collect_sorted_rows(chains) == [(n, 3, 4 - n) for n in range(4)]
    assert staged_plans and not get_broadcast_join_keys(staged_plans)


def test_empty_graph_returns_empty_results(spark):
    edges = make_df(spark, EDGE_SCHEMA, [])
    assert (
        connected_components(edges).isEmpty() and compute_longest_paths(edges).isEmpty()
    )
