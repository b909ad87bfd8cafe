"""A batch table whose per-batch cost does not grow with the number of batches.

A service appends a batch every few seconds, so directory listing would soon dominate the runtime.
A journal numbers its batches contiguously and finds the last one by probing paths. Each batch also
stores *max stats*: running maxima, such as the highest ID so far. These never decrease, so a
backward search finds the first batch that can contain a given value.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.columns import Schema
from rowtide.storage import folders
from rowtide.storage.tables import BatchTable

MaxStats = dict[str, int]

_MAX_STATS_FILE = "_peaks.json"


class Journal(BatchTable):
    """A contiguously numbered batch table. ``compute_stats`` returns a bounded set of maxima for a written batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        compute_stats: Callable[[DataFrame], MaxStats] | None = None,
    ):
        super().__init__(spark, path, schema)
        self._measure = compute_stats
        self._known_end = 0

    def next_number(self) -> int:
        """Return the batch number after the last committed batch."""
        start = self._known_end
        end = start + _find_first_false(
            lambda offset: folders.exists(self.spark, self._folder(start + offset))
        )
        self._known_end = end
        return end

    def numbers(self, before: int | None = None) -> range:
        """Return the committed batch numbers in ascending order."""
        return range(self.next_number())[:before]

    def peaks(self, number: int | None = None) -> MaxStats:
        """Return the running maxima as of the given batch (the latest by default)."""
        number = self.next_number() - 1 if number is None else number
        return (
            json.loads(
                folders.read_text(
                    self.spark, f"{self._folder(number)}/{_MAX_STATS_FILE}"
                )
            )
            if number >= 0
            else {}
        )

    def reaching(self, lower_bounds: Mapping[str, int]) -> range:
        """Return the batch numbers starting at the first where any running maximum is at least its lower bound."""
        end = self.next_number()

        def meets_lower_bound(offset_from_end: int) -> bool:
            return any(
                max_value >= lower_bounds[name]
                for name, max_value in self.peaks(end - 1 - offset_from_end).items()
                if name in lower_bounds
            )

        return range(end - _find_first_false(meets_lower_bound), end)

    def _complete(self, temp_path: str, number: int) -> None:
        if number != self.next_number():
            raise ValueError(f"batch {number} would leave a gap in {self.path}")
        if self._measure:
            max_stats = self.peaks(number - 1)
            for name, value in self._measure(
                self.spark.read.schema(self.schema).parquet(temp_path)
            ).items():
                max_stats[name] = max(value, max_stats.get(name, value))
            folders.write_text(
                self.spark, f"{temp_path}/{_MAX_STATS_FILE}", json.dumps(max_stats)
            )
        super()._complete(temp_path, number)


class DurableCursor:
    """A persisted integer. Each save writes a new small file, so a crash leaves the previous value intact."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._n_saves = _find_first_false(
            lambda version: folders.exists(spark, f"{path}/{version}")
        )
        self._value = (
            int(folders.read_text(spark, f"{path}/{self._n_saves - 1}"))
            if self._n_saves
            else None
        )

    def read(self) -> int | None:
        """Return the last saved value, or None if there is none."""
        return self._value

    def save(self, value: int) -> None:
        """Atomically persist a new value."""
        temp_path = f"{self._path}/_draft-{uuid4().hex}"
        folders.write_text(self._spark, temp_path, str(value))
        folders.publish(self._spark, temp_path, f"{self._path}/{self._n_saves}")
        self._n_saves, self._value = self._n_saves + 1, value


def _find_first_false(predicate: Callable[[int], bool]) -> int:
    """Find the first index where ``predicate`` is false by exponential search. It must stay false from there on."""
    low, high = 0, 0
    while predicate(high):
        low, high = high + 1, 2 * high + 1
    return bisect_left(range(high), True, low, key=lambda index: not predicate(index))
