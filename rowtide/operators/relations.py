"""As-of joins and referential integrity checks between two change streams linked by a foreign key.

Both operators union child and parent events into one ordered sequence per parent row. A join on
the key would pair every child event with every version of its parent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from rowtide.functions.columns import Schema
from rowtide.functions.images import build_row_key
from rowtide.functions.strict_json import with_fields
from rowtide.model import CHANGE_ORDER, is_delete
from rowtide.operators.state import filter_table_events
from rowtide.scaling.ordered import annotate, first_after, last_before
from rowtide.storage.workspace import stage


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from the integer ``field`` of table ``child`` to ``parent_key`` of table ``parent``."""

    child: str
    field: str
    parent: str
    parent_key: str = "id"

    def parent_row_key(self, child_fields: Column) -> Column:
        """Build the parent's row key from a child's typed fields; null if the foreign key is null."""
        parent_id = child_fields[self.field]
        return when(parent_id.isNotNull(), build_row_key({self.parent_key: parent_id}))


def _get_child_events(log: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Return the child table's non-delete events, with the ``parent_id`` and ``row_key`` of their parent."""
    events = log.where((col("table_name") == foreign_key.child) & ~is_delete())
    fields = col("fields")
    return with_fields(
        events, "after_data", StructType([StructField(foreign_key.field, LongType())])
    ).select(
        *CHANGE_ORDER,
        fields[foreign_key.field].alias("parent_id"),
        foreign_key.parent_row_key(fields).alias("row_key"),
    )


def _merged(children: DataFrame, parents: DataFrame) -> DataFrame:
    combined = children.unionByName(parents, allowMissingColumns=True)
    return stage(combined.withColumn("is_child", col("parent").isNull()))


def enrich_as_of(log: DataFrame, foreign_key: ForeignKey, fields: Schema) -> DataFrame:
    """Enrich each child change with its parent's ``fields`` as of the child's source timestamp.

    ``parent_state`` is ``live``, ``deleted`` or ``unknown``; ``parent_log_id`` identifies the matched event.
    """
    parents = with_fields(
        filter_table_events(log, foreign_key.parent), "after_data", fields
    ).select(
        "row_key", *CHANGE_ORDER, struct("id", "operation", "fields").alias("parent")
    )
    merged = _merged(_get_child_events(log, foreign_key), parents)
    matched = annotate(
        merged,
        ["row_key"],
        ["source_timestamp", "is_child", "id"],
        version=last_before("parent"),
    )
    is_deleted = is_delete("version.operation")
    return matched.where("is_child").select(
        *CHANGE_ORDER,
        "parent_id",
        when(is_deleted, "deleted")
        .when(~is_deleted, "live")
        .otherwise("unknown")
        .alias("parent_state"),
        col("version.id").alias("parent_log_id"),
        when(~is_deleted, col("version.fields")).alias("fields"),
    )


def find_orphans(log: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Find child events whose parent does not exist at their position in the log (delivery order).

    ``release_id`` is the log id of the next event that creates the parent, so the child can be deferred until then.
    """
    parents = filter_table_events(log, foreign_key.parent).select(
        "row_key", "id", struct("operation").alias("parent")
    )
    merged = _merged(
        _get_child_events(log, foreign_key).drop("source_timestamp"), parents
    )
    annotated = annotate(
        merged.where(col("row_key").isNotNull()),
        ["row_key"],
        ["id"],
        earlier=last_before("parent"),
        later=first_after("parent"),
        release_id=first_after(when(~is_delete("parent.operation"), col("id"))),
    )
    orphan_reason = (
        when(
            col("earlier").isNotNull(),
            when(is_delete("earlier.operation"), "parent_deleted"),
        )
        .when(col("later").isNotNull(), "parent_later")
        .otherwise("parent_unknown")
    )
    orphans = annotated.where(col("is_child") & orphan_reason.isNotNull())
    return orphans.select(
        "id", "parent_id", orphan_reason.alias("problem"), "release_id"
    )
