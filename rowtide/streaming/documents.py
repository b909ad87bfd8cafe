"""Nested documents (a parent row with arrays of child rows), updated incrementally from several tables' changes."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from json import dumps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.strict_json import is_json_object
from rowtide.jobs.replica import RowStateStore
from rowtide.model import DELETE, UPSERT, has_key, is_delete
from rowtide.scaling.reduce import latest_per_group
from rowtide.storage.tables import TOMBSTONE_COLUMN, KeyedTable
from rowtide.storage.workspace import stage
from rowtide.streaming.runner import for_each_batch

_MEMBER_KEY_COLUMNS = ("part", "member_key")
_VERSION_COLUMNS = ("major", "minor")


def to_member_changes(
    df: DataFrame,
    part: str,
    key: Column,
    version: tuple[Column, Column],
    owner: Column,
    json: Column,
    rank: Column | None = None,
) -> DataFrame:
    """Convert any table's changes to member changes for one ``part`` of the documents.

    For each member, the change with the highest (major, minor) ``version`` wins. It writes ``json`` to the document
    keyed by ``owner``; if either is null, the member belongs to no document. Arrays are sorted by ``rank`` and ``key``.
    """
    fields = struct(
        owner.alias("row_key"),
        lit(rank).cast("bigint").alias("rank"),
        json.alias("json"),
    )
    changes = df.select(
        lit(part).alias("part"),
        key.cast("string").alias("member_key"),
        *(
            component.cast("bigint").alias(name)
            for component, name in zip(version, _VERSION_COLUMNS)
        ),
        fields.alias("fields"),
    )
    is_in_document = col("fields.row_key").isNotNull() & col("fields.json").isNotNull()
    return changes.withColumn(
        "operation", when(is_in_document, UPSERT).otherwise(DELETE)
    )


def member_changes_from_log(
    log: DataFrame, table: str, part: str, owner: Column
) -> DataFrame:
    """Apply :func:`to_member_changes` to a table's log events. A row's after image is a member while it is a JSON object."""
    after_image = when(~is_delete() & is_json_object("after_data"), col("after_data"))
    events = log.where((col("table_name") == table) & has_key())
    version = unix_micros("source_timestamp"), col("id")
    return to_member_changes(events, part, col("row_key"), version, owner, after_image)


class NestedDocuments:
    """Maintains one JSON document per live ``parent_part`` member, with that member and an array for each of ``child_parts``.

    Children are retained before their parent arrives and after it is deleted, so changes may arrive
    in any order. Each batch writes only the documents in which a member was added, removed or updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        parent_part: str,
        child_parts: Sequence[str],
    ):
        self._parent = parent_part
        self._children = child_parts
        self._checkpoint = f"{path}/checkpoint"
        key_schema = "part string, member_key string"
        value_schema = "row_key string, rank bigint, json string"
        self._members = RowStateStore(
            spark,
            f"{path}/members",
            key_schema,
            "major bigint, minor bigint",
            value_schema,
        )
        self._by_document = KeyedTable(
            spark,
            f"{path}/by-document",
            f"{key_schema}, {value_schema}",
            ["row_key", *_MEMBER_KEY_COLUMNS],
            found_by=["row_key"],
        )
        self._documents = KeyedTable(
            spark, f"{path}/documents", "row_key string, document string", ["row_key"]
        )

    def start(
        self, *change_streams: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query over streams produced by :func:`to_member_changes`."""
        return for_each_batch(
            reduce(DataFrame.unionByName, change_streams),
            self.advance,
            self._checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return ``row_key, document`` for every live parent."""
        return self._documents.read()

    def advance(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Process one micro-batch and return the upserted or deleted documents."""
        changed = self._members.merge(
            stage(latest_per_group(changes, _MEMBER_KEY_COLUMNS, _VERSION_COLUMNS)),
            batch_id,
        )
        is_moved_or_deleted = col("replaced").isNotNull() & ~col(
            "replaced.row_key"
        ).eqNullSafe(col("fields.row_key"))
        upserts = changed.where(col("fields").isNotNull()).select(
            *_MEMBER_KEY_COLUMNS, "fields.*", lit(False).alias(TOMBSTONE_COLUMN)
        )
        tombstones = changed.where(is_moved_or_deleted).select(
            *_MEMBER_KEY_COLUMNS, "replaced.*", lit(True).alias(TOMBSTONE_COLUMN)
        )
        affected_keys = (
            self._by_document.upsert(upserts.union(tombstones), batch_id)
            .select("row_key")
            .distinct()
        )

        members = self._by_document.read(matching=affected_keys).unionByName(
            affected_keys, allowMissingColumns=True
        )
        documents = members.groupBy("row_key").agg(self._document().alias("document"))
        return self._documents.upsert(
            documents.withColumn(TOMBSTONE_COLUMN, col("document").isNull()), batch_id
        )

    def _document(self) -> Column:
        """Return an aggregate that concatenates the members' JSON into a document, or is null if there is no parent."""
        fragments = [
            lit(f"{{{dumps(self._parent)}:"),
            F.max(when(col("part") == self._parent, col("json"))),
        ]
        for name in self._children:
            sorted_members = sort_array(
                collect_list(
                    when(col("part") == name, struct("rank", "member_key", "json"))
                )
            )
            fragments += [
                lit(f",{dumps(name)}:["),
                array_join(sorted_members["json"], ","),
                lit("]"),
            ]
        return concat(*fragments, lit("}"))
