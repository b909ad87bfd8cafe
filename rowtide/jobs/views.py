"""Materialized views over source tables, updated incrementally from stored state and new events.

Each of a view's tables is written under the batch ID, with the result table last. Retrying a batch after
a crash skips the tables already written and completes the rest, so the batch is applied exactly once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when
from pyspark.sql.types import LongType, StructField, StructType

from rowtide.functions.columns import Schema, as_struct, first_matching_label
from rowtide.jobs.replica import Replica
from rowtide.model import DELETE, INSERT, UPDATE, is_delete
from rowtide.operators.relations import ForeignKey
from rowtide.scaling.joins import lookup_join
from rowtide.session import run_concurrently
from rowtide.storage.tables import TOMBSTONE_COLUMN, BatchTable, KeyedTable
from rowtide.storage.workspace import stage, temporary_stages


class AggregateView:
    """Maintains the per-group count, sum and average of an integer field over a table's live rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        group_by: Schema,
        amount_column: str,
    ):
        group_schema = as_struct(group_by)
        self._groups = group_schema.names
        self._amount = amount_column
        self._rows = Replica(
            spark,
            f"{path}/rows",
            table,
            StructType([*group_schema, StructField(amount_column, LongType())]),
        )
        totals_schema = as_struct(
            "n_rows bigint, n_amounts bigint, total decimal(38,0)"
        )
        self._totals = BatchTable(
            spark, f"{path}/totals", StructType([*group_schema, *totals_schema])
        )

    def advance(self, log: DataFrame, batch_id: int) -> None:
        """Apply a batch to the totals by subtracting each changed row's old values and adding its new ones."""
        changes = self._rows.advance(log, batch_id)
        totals = (
            self._totals.newest(before=batch_id)
            .unionByName(self._contributions(changes, "replaced", -1))
            .unionByName(self._contributions(changes, "fields", 1))
            .groupBy(*self._groups)
            .agg(
                *(F.sum(name).alias(name) for name in ("n_rows", "n_amounts", "total"))
            )
        )
        self._totals.append(totals.where(col("n_rows") > 0), batch_id)

    def read(self) -> DataFrame:
        """Return one row per non-empty group. ``total`` and ``average`` are null if all its amounts are null."""
        total = when(col("n_amounts") > 0, col("total"))
        return self._totals.newest().select(
            *self._groups,
            "n_rows",
            total.cast("bigint").alias("total"),
            try_divide(total.cast("double"), col("n_amounts")).alias("average"),
        )

    def _contributions(
        self, changes: DataFrame, image_column: str, sign: int
    ) -> DataFrame:
        row = col(image_column)
        amount = row[self._amount]
        return changes.where(row.isNotNull()).select(
            *(row[name].alias(name) for name in self._groups),
            lit(sign).alias("n_rows"),
            when(amount.isNull(), 0).otherwise(sign).alias("n_amounts"),
            (coalesce(amount, lit(0)).cast("decimal(20,0)") * sign).alias("total"),
        )


class JoinView:
    """Maintains an inner join of live child rows to their live parents as either table changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        foreign_key: ForeignKey,
        child_fields: Schema,
        parent_fields: Schema,
    ):
        self._spark, self._link = spark, foreign_key
        self._children = Replica(
            spark, f"{path}/children", foreign_key.child, child_fields
        )
        self._parents = Replica(
            spark, f"{path}/parents", foreign_key.parent, parent_fields
        )
        joined_schema = StructType([*self._children.fields, *self._parents.fields])
        schema = StructType(
            [
                *as_struct("row_key string, operation string"),
                StructField("fields", joined_schema),
            ]
        )
        self._view = KeyedTable(spark, f"{path}/view", schema, ["row_key"])

    def advance(self, log: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch and return the resulting changes to the view. Deletes contain the old values."""
        child_changes, parent_changes = run_concurrently(
            self._spark,
            [
                partial(replica.advance, log, batch_id)
                for replica in (self._children, self._parents)
            ],
        )
        with temporary_stages(self._spark):
            affected_children = stage(
                self._affected_children(child_changes, parent_changes)
            )
            parent_keys = affected_children.select(
                col("parent_key").alias("row_key")
            ).distinct()
            parents = (
                self._parents.live(parent_keys)
                .select("row_key", "fields")
                .toDF("parent_key", "parent")
            )
            previous_rows = self._view.read(
                before=batch_id, matching=affected_children.select("row_key")
            )

            old, new = col("old"), col("new")
            operation = first_matching_label(
                [(INSERT, old.isNull()), (DELETE, new.isNull()), (UPDATE, lit(True))]
            )
            changes = (
                lookup_join(
                    affected_children, parents, ["parent_key"], spread_by="row_key"
                )
                .withColumn(
                    "new",
                    when(col("parent").isNotNull(), struct("child.*", "parent.*")),
                )
                .join(
                    previous_rows.select("row_key", col("fields").alias("old")),
                    "row_key",
                    "left",
                )
                .where(~old.eqNullSafe(new))
                .select(
                    "row_key",
                    operation.alias("operation"),
                    coalesce(new, old).alias("fields"),
                )
            )
            upserted = self._view.upsert(
                changes.withColumn(TOMBSTONE_COLUMN, is_delete()), batch_id
            )
        return upserted.select("row_key", "operation", "fields.*")

    def read(self) -> DataFrame:
        """Return the current rows of the view."""
        return self._view.read().select("row_key", "fields.*")

    def _affected_children(
        self, child_changes: DataFrame, parent_changes: DataFrame
    ) -> DataFrame:
        """Return child rows whose own or parent's fields changed in the batch. Deleted rows have no parent."""
        has_changed = ~col("fields").eqNullSafe(col("replaced"))
        parent_key = self._link.parent_row_key(col("fields"))
        columns = (
            "row_key",
            col("fields").alias("child"),
            parent_key.alias("parent_key"),
        )
        changed_parents = parent_changes.where(has_changed).select(
            col("row_key").alias("parent_key")
        )
        dependent_rows = (
            self._children.live()
            .select(*columns)
            .join(changed_parents, "parent_key", "left_semi")
        )
        return (
            child_changes.where(has_changed)
            .select(*columns)
            .unionByName(dependent_rows)
            .dropDuplicates(["row_key"])
        )
