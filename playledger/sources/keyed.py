"""A table with keyed upserts whose cost scales with the changeset rather than the table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, struct, when
from pyspark.sql.types import StructType

from playledger.operators.frames import is_broadcastable, union_all
from playledger.schemas import BOOLEAN, LONG, TEXT, schema_of
from playledger.session import TABLE_CODEC, interim_scope, materialize
from playledger.sources.files import Folder
from playledger.sources.parquet import ParquetTable

_STATE_FILE = "_state.json"
# Writes before a partition is compacted: if half its rows are obsolete, or just to merge files.
_WRITES_IF_HALF_DEAD, _MAX_WRITES = 8, 200


def build_changeset(inserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union new rows with tombstones for `deletes`, which may hold full rows or only keys."""
    inputs = ((inserts, False), (deletes, True))
    return union_all(
        df.withColumn("retired", lit(is_tombstone)) for df, is_tombstone in inputs
    )


@dataclass
class _State:
    """Commit state, plus each partition's write, row and tombstone counts since last compaction."""

    begun: int = 0
    committed: int = 0
    step: str | None = None
    has_marks: bool = False
    abandoned: list[int] = field(default_factory=list)
    parts: dict[str, list[int]] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read change log that is compacted once enough of its rows are obsolete.

    A changeset appends its new rows and a tombstone (`retired`) for each key whose earlier rows are
    replaced or deleted. It is committed atomically by recording it in a small state file.

    Args:
        key: the columns that tombstones match on. Matching is null-safe, and keys may repeat.
        by_day: a date column of the key. Each day is then stored, read and compacted separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        by_day: str | None = None,
    ) -> None:
        self.schema, self.key = schema, list(key)
        self._part = col(by_day).cast("string") if by_day else lit("all")
        log_schema = schema_of(schema, retired=BOOLEAN, write=LONG, _part=TEXT)
        self._log = ParquetTable(spark, path, log_schema, ["_part"])
        self._log_as_given = ParquetTable(
            spark, path, log_schema, ["_part"], rebalance=False
        )
        self._folder = Folder(spark, path)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to `days`."""
        entries = self._entries(self._state(), days)
        return self._resolved(
            entries, store_marks=not is_broadcastable(entries)
        ).select(*self.schema.names)

    def read_for_update(self, days: Iterable[date] | None = None) -> DataFrame:
        """Finish any interrupted compaction, then return the rows to base a changeset on."""
        self._log.recover()
        state = self._state()
        entries = self._entries(state, days)
        if state.has_marks:
            # Materialize the tombstones so Spark sees how few there are and won't shuffle the rows.
            entries = self._resolved(entries, store_marks=True)
        return entries.select(*self.schema.names)

    def days(self) -> list[date]:
        """List the days that have been written."""
        return sorted(map(date.fromisoformat, self._state().parts))

    def has_applied(self, step: str) -> bool:
        """Return whether `step` committed the latest changeset."""
        return self._state().step == step

    def last_change(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the latest changeset as submitted, even if its job stopped after the commit."""
        self._log.recover()
        state = self._state()
        latest = self._entries(state, days).filter(col("write") == state.committed)
        return latest.drop("write", "_part")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.change(build_changeset(rows, self.read_for_update().select(*self.key)))

    def upsert(self, rows: DataFrame, step: str | None = None) -> None:
        """Insert `rows`, replacing all existing rows with the same keys. Idempotent per `step`."""
        changeset = rows.withColumn("retired", explode(lit([False, True])))
        value_columns = [name for name in self.schema.names if name not in self.key]
        masked_values = {
            name: when(~col("retired"), col(name)) for name in value_columns
        }
        self.change(changeset.withColumns(masked_values), step)

    def change(
        self,
        changeset: DataFrame,
        step: str | None = None,
        rebalance: bool = True,
        days: Iterable[date] | None = None,
    ) -> None:
        """Commit a changeset from `build_changeset`. Repeating the latest `step` is a no-op.

        Disable `rebalance` if the changeset is already partitioned by day. Passing all the `days`
        it may contain avoids materializing an intermediate copy.
        """
        state = self._state()
        if step is not None and state.step == step:
            return
        state.abandoned += [state.begun] if state.begun > state.committed else []
        state.begun += 1
        self._save(state)
        log = self._log if rebalance else self._log_as_given
        with interim_scope():
            versioned = changeset.withColumns(
                {"write": lit(state.begun), "_part": self._part}
            )
            if days is None:
                entries = materialize(versioned.to(log.schema), TABLE_CODEC)
                log.append(entries)
            else:
                log.append(versioned)
                entries = log.read({"_part": days}).filter(col("write") == state.begun)
            stats = (
                entries.groupBy("_part").agg(count("*"), count_if("retired")).collect()
            )
        for part, *counts in stats:
            state.parts[part] = list(
                map(sum, zip(state.parts.get(part, (0, 0, 0)), (1, *counts)))
            )
        state.committed, state.step = state.begun, step
        state.has_marks |= any(num_tombstones for _, _, num_tombstones in stats)
        self._save(state)
        self._fold(state)

    def _fold(self, state: _State) -> None:
        """Compact partitions with enough writes to amortize it, preserving the latest changeset."""
        to_compact = {
            part: [1, max(num_rows - 2 * num_tombstones, 0), 0]
            for part, (num_writes, num_rows, num_tombstones) in state.parts.items()
            if num_writes
            >= (_WRITES_IF_HALF_DEAD if 4 * num_tombstones >= num_rows else _MAX_WRITES)
        }
        if to_compact:
            entries = self._entries(state, to_compact)
            is_latest = col("write") == state.committed
            compacted = self._resolved(entries.filter(~is_latest)).unionByName(
                entries.filter(is_latest)
            )
            self._log.rewrite(compacted, {"_part": to_compact})
            state.parts |= to_compact
            self._save(state)

    def _entries(self, state: _State, days: Iterable[object] | None) -> DataFrame:
        parts = (
            state.parts.keys() if days is None else state.parts.keys() & map(str, days)
        )
        write_id = col("write")
        is_committed = (write_id <= state.committed) & ~write_id.isin(state.abandoned)
        return self._log.read({"_part": parts}).filter(is_committed)

    def _resolved(self, entries: DataFrame, store_marks: bool = False) -> DataFrame:
        tombstones = entries.filter("retired").select(
            struct(*self.key, "write").alias("_mark")
        )
        tombstones = materialize(tombstones) if store_marks else tombstones
        keys_match = " AND ".join(f"{name} <=> _mark.{name}" for name in self.key)
        is_superseded = expr(f"{keys_match} AND write < _mark.write")
        return entries.filter("NOT retired").join(
            tombstones, is_superseded, "left_anti"
        )

    def _state(self) -> _State:
        return _State(**self._folder.read_json(_STATE_FILE) or {})

    def _save(self, state: _State) -> None:
        self._folder.put_json(_STATE_FILE, asdict(state))
