"""Offsets: the text checkpoints, one per ``<connector>:<table>``, from which polling resumes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from rowtide.functions.columns import first_matching_label
from rowtide.functions.instants import format_rfc3339, micros_between, parse_rfc3339
from rowtide.model import CHANGE_ORDER
from rowtide.scaling.ordered import annotate, previous_row


def _connector_id() -> Column:
    return concat("connector", lit(":"), "table_name").alias("connector_id")


def _max_watermark() -> Column:
    return format_rfc3339(F.max("source_timestamp")).alias("last_offset")


def compute_high_watermarks(events: DataFrame) -> DataFrame:
    """Compute each table's high-watermark offset from ``events``. Tables without events are omitted."""
    return events.groupBy(_connector_id()).agg(_max_watermark())


def recover_offsets(log: DataFrame) -> DataFrame:
    """Rebuild each table's offset from the log, along with its latest event's row key and its event count."""
    return log.groupBy(_connector_id()).agg(
        _max_watermark(),
        max_by("row_key", struct(*CHANGE_ORDER)).alias("last_key"),
        count("*").alias("n_events"),
    )


def resolve_offsets(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each logged table's resume position and the number of stored events after it.

    If the offset is missing, empty or invalid, polling restarts from the beginning.
    """
    resume_after = col("resume_after")
    state = (
        when(col("last_offset") == "", "empty")
        .when(resume_after.isNull(), "invalid")
        .otherwise("valid")
    )
    parsed_offsets = offsets.withColumn(
        "resume_after", parse_rfc3339("last_offset")
    ).withColumn("offset_state", state)
    is_after_offset = resume_after.isNull() | (col("source_timestamp") > resume_after)
    return (
        log.select(_connector_id(), "source_timestamp")
        .join(parsed_offsets, "connector_id", "left")
        .fillna({"offset_state": "missing"})
        .groupBy("connector_id", "offset_state", "resume_after")
        .agg(count_if(is_after_offset).alias("n_events_beyond"))
    )


def _build_offset_journal(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Union stored offsets with offset commits. Stored offsets have a null ``save_id``, so they sort first."""
    stored = offsets.select(
        "connector_id", "last_offset", col("updated_at").alias("saved_at")
    )
    return commits.unionByName(stored, allowMissingColumns=True)


def upsert_offsets(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Upsert offset commits. The highest ``save_id`` takes precedence, even if it rewinds the offset."""
    merged = (
        _build_offset_journal(offsets, commits)
        .groupBy("connector_id")
        .agg(
            F.max(struct("save_id", "last_offset", "saved_at")).alias("last"),
            count("save_id").alias("n_saves"),
            bool_or(col("save_id").isNull()).alias("was_stored"),
        )
    )
    outcome = (
        when(col("n_saves") == 0, "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged.select(
        "connector_id",
        "last.last_offset",
        col("last.saved_at").alias("updated_at"),
        outcome.alias("outcome"),
        "n_saves",
    )


def find_offset_regressions(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that replaced a valid offset with an earlier one (``rewind``) or an invalid one (``reset``)."""
    journal = _build_offset_journal(offsets, commits).withColumn(
        "instant", parse_rfc3339("last_offset")
    )
    transitions = annotate(
        journal,
        ["connector_id"],
        ["save_id"],
        previous=previous_row("last_offset", "instant"),
    )
    rewind_us = micros_between("instant", "previous.instant")
    kind = first_matching_label(
        [("reset", col("instant").isNull()), ("rewind", rewind_us > 0)]
    )
    return transitions.where(
        col("previous.instant").isNotNull() & kind.isNotNull()
    ).select(
        "save_id",
        "connector_id",
        kind.alias("kind"),
        col("previous.last_offset").alias("previous_offset"),
        "last_offset",
        rewind_us.alias("rewind_us"),
    )
