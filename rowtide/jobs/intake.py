"""Ingest change event envelopes from external connectors."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowtide.functions.instants import Clock, wall_clock
from rowtide.model import ENVELOPE_SCHEMA
from rowtide.operators import validation
from rowtide.operators.envelope import from_log_rows, to_log_rows
from rowtide.session import run_concurrently
from rowtide.storage.event_log import EventLog
from rowtide.storage.tables import TOMBSTONE_COLUMN, KeyedTable, report_once
from rowtide.storage.workspace import stage, temporary_stages

ARRIVAL_ORDER = ("arrival_no",)


def store_events(
    envelopes: DataFrame, log: EventLog, rejects_path: str, clock: Clock = wall_clock
) -> DataFrame:
    """Append envelopes that satisfy the log's constraints, in arrival order, and return the new rows.

    Rejected rows are written to the table at ``rejects_path`` with their constraint ``violation``.
    """
    with temporary_stages(log.spark):
        validated = stage(
            to_log_rows(envelopes).withColumn(
                "violation", validation.constraint_violation()
            )
        )
        is_rejected = col("violation").isNotNull()
        write_rejects = partial(
            report_once, validated.where(is_rejected), rejects_path, ARRIVAL_ORDER
        )
        append_valid = partial(
            log.append,
            validated.where(~is_rejected),
            clock(),
            ARRIVAL_ORDER,
            content_ids=False,
        )
        _, appended = run_concurrently(log.spark, [write_rejects, append_valid])
    return appended


def copy_log_rows(
    rows: DataFrame, log: EventLog, clock: Clock = wall_clock
) -> DataFrame:
    """Append rows from another event log, preserving their order, and return the new rows.

    The source log already accepted these rows, so validation is skipped and none are rejected.
    """
    return log.append(
        to_log_rows(from_log_rows(rows)), clock(), ARRIVAL_ORDER, content_ids=False
    )


class EventIngestor:
    """Appends valid envelopes to the event log and holds invalid ones in a dead-letter table until repaired."""

    def __init__(
        self, log: EventLog, dead_letters_path: str, clock: Clock = wall_clock
    ):
        self.log = log
        self._dead = KeyedTable(
            log.spark,
            dead_letters_path,
            f"{ENVELOPE_SCHEMA}, reason string",
            ARRIVAL_ORDER,
        )
        self._clock = clock

    def dead_letters(self) -> DataFrame:
        """Return the dead-lettered envelopes as received, with their failure ``reason``."""
        return self._dead.read()

    def accept(self, envelopes: DataFrame) -> None:
        """Ingest one batch of envelopes idempotently."""
        with temporary_stages(self.log.spark):
            validated = stage(validation.dead_letters(envelopes))
            valid = validated.where(col("reason").isNull())
            invalid = validated.where(col("reason").isNotNull())
            run_concurrently(
                self.log.spark,
                [partial(self._append, valid), partial(self._dead.upsert, invalid)],
            )

    def redrive(
        self, repair: Callable[[DataFrame], DataFrame] = validation.tidy_operation
    ) -> DataFrame:
        """Repair the dead letters, resubmit those that pass validation, and return each with its ``outcome``.

        Rows are deleted from the dead-letter table only after their events are in the log. The result is
        staged, so call this inside :func:`temporary_stages` to clean it up after use.
        """
        outcomes = stage(
            validation.redrive(repair(self.dead_letters()), self.log.stored())
        )
        self._append(outcomes.where(col("outcome") == validation.RESUBMITTED))
        self._dead.upsert(
            outcomes.where(col("outcome") != validation.STILL_DEAD).withColumn(
                TOMBSTONE_COLUMN, lit(True)
            )
        )
        return outcomes

    def _append(self, envelopes: DataFrame) -> None:
        self.log.append(
            to_log_rows(envelopes), self._clock(), ARRIVAL_ORDER, content_ids=False
        )
