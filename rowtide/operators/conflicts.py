"""Determine which committed transactions can be replayed in parallel.

Two transactions conflict if they write to the same row, or if one truncates a table that the other
writes to or truncates. A hot key would produce a quadratic number of conflicts, so both operators use
a linear number of edges that transitively imply all the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    stack,
    when,
)

from rowtide.model import ROW_KEY_COLUMNS, has_key
from rowtide.operators.transactions import (
    ROW_CHANGE_TYPES,
    TRUNCATED,
    get_commits,
    get_committed_records,
    has_record_type,
)
from rowtide.scaling.graphs import connected_components, compute_longest_paths
from rowtide.scaling.joins import lookup_join, with_shuffle_hint
from rowtide.scaling.ordered import annotate, first_after, last_before, previous_row
from rowtide.storage.workspace import stage


def conflict_edges(records: DataFrame) -> DataFrame:
    """Build ``(source, target)`` edges between commit LSNs so that a path connects every conflicting pair.

    A transaction follows the previous transaction on each of its rows. It also follows the last truncation
    of each of its tables, and precedes the next.
    """
    changes = get_committed_records(
        records,
        has_record_type(*ROW_CHANGE_TYPES, TRUNCATED) & col("table_name").isNotNull(),
    )
    keys = when(has_record_type(TRUNCATED), array(lit(None))).otherwise(
        array_compact(array("row_key", "new_key"))
    )
    # A null key represents a truncation.
    writes = stage(
        changes.select(
            "table_name", explode(keys).alias("row_key"), "commit_lsn"
        ).distinct()
    )

    row_writes = annotate(
        writes.where(has_key()),
        ROW_KEY_COLUMNS,
        ["commit_lsn"],
        previous=previous_row("commit_lsn"),
    )
    edges = row_writes.select(
        col("previous.commit_lsn").alias("source"), col("commit_lsn").alias("target")
    )
    return edges.unionByName(_build_truncation_edges(writes)).dropna().distinct()


def _build_truncation_edges(writes: DataFrame) -> DataFrame:
    truncated_tables = writes.where(~has_key()).select("table_name")
    table_commits = (
        writes.join(truncated_tables, "table_name", "left_semi")
        .groupBy("table_name", "commit_lsn")
        .agg(F.max(when(~has_key(), col("commit_lsn"))).alias("truncation"))
    )
    annotated = annotate(
        table_commits,
        ["table_name"],
        ["commit_lsn"],
        last=last_before("truncation"),
        next=first_after("truncation"),
    )
    return annotated.select(
        stack(lit(2), "last", "commit_lsn", "commit_lsn", "next").alias(
            "source", "target"
        )
    )


def find_conflict_components(records: DataFrame) -> DataFrame:
    """Return each committed transaction's connected component in the conflict graph, identified by its minimum txid."""
    components = connected_components(conflict_edges(records)).withColumnRenamed(
        "vertex", "commit_lsn"
    )
    members = stage(
        get_commits(records)
        .join(with_shuffle_hint(components), "commit_lsn", "left")
        .select("txid", coalesce("component", "commit_lsn").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("txid").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(
        members, groups, ["component"], spread_by="txid", shuffle=True
    ).drop("component")


def assign_replay_levels(records: DataFrame) -> DataFrame:
    """Assign each committed transaction its earliest replay level (``wave``), one above its highest conflicting predecessor."""
    depths = compute_longest_paths(conflict_edges(records)).withColumnRenamed(
        "vertex", "commit_lsn"
    )
    commit_depths = get_commits(records).join(
        with_shuffle_hint(depths), "commit_lsn", "left"
    )
    return commit_depths.select(
        "txid", "commit_lsn", (coalesce("length", lit(0)) + 1).alias("wave")
    )
