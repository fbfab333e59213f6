"""Published tables with blue/green partitions, which isolate readers from in-progress writes.

A partition is a day, a month or the whole table, and has two directories, `slot=blue/part=...` and
`slot=green/part=...`. A release points to the live slot, and the next run to change the partition
writes the standby. Cost scales with the changed partitions, and readers switch over atomically.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, expr, lit, split, when
from pyspark.sql.types import StructType

from playledger.schemas import TEXT, schema_of
from playledger.session import run_concurrently
from playledger.sources.exports import write_export
from playledger.sources.files import Folder
from playledger.sources.parquet import ParquetTable, empty_dataframe, write_empty

BLUE, GREEN = "blue", "green"
# Partition name for unpartitioned tables and for rows with a null partition value.
UNPARTITIONED_PART = "all"

_PARTITION_COLUMNS = ["slot", "part"]


@dataclass(frozen=True)
class Part:
    """A partition's live `files`, the `run` that produced its rows, and its size statistics."""

    slot: str
    run: int
    files: Sequence[str]
    sizes: Mapping[str, int] = field(default_factory=dict)


Parts = Mapping[str, Part]


@dataclass(frozen=True)
class SlottedTable:
    """A table stored in blue/green slots. A release's `parts` determine which slots are live.

    Attributes:
        divided_by: the column to partition by.
        sorted_by: if set, write a CSV export in this order, which must start with `divided_by`.
        rebalance: shuffle rows into evenly sized files. Disable it if already grouped by partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    divided_by: str | None = None
    sorted_by: Sequence[str] = ()
    rebalance: bool = True

    def read(self, parts: Parts) -> DataFrame:
        """Read the given Parquet partitions."""
        paths = [
            f"{self.path}/{_folder(part.slot, name)}" for name, part in parts.items()
        ]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def stage(
        self, rows: DataFrame, names: Iterable[str], live: Parts, run_id: int
    ) -> dict[str, Part]:
        """Write the named partitions to their standby slots and return those that received rows."""
        slots = {
            name: GREEN if name in live and live[name].slot == BLUE else BLUE
            for name in names
        }
        if not slots:
            return {}
        old_files = set().union(*self._files(slots).values()) if live else set()

        part = coalesce(
            expr(self.divided_by or "NULL").cast("string"), lit(UNPARTITIONED_PART)
        )
        green_parts = ",".join(name for name, slot in slots.items() if slot == GREEN)
        slot = when(
            array_contains(split(lit(green_parts), ","), part), GREEN
        ).otherwise(BLUE)
        self._write(
            rows.to(self.schema).withColumns({"slot": slot, "part": part}), slots, live
        )

        # File names are unique per write, so a directory that still has an old file got no rows.
        listing = self._files(slots)
        written = [
            name
            for name, files in listing.items()
            if files and old_files.isdisjoint(files)
        ]
        return {name: Part(slots[name], run_id, listing[name]) for name in written}

    def pieces(self, parts: Parts) -> list[str]:
        """List these partitions' files in order, relative to the table's parent directory."""
        table_name = self.path.rpartition("/")[2]
        return [
            f"{table_name}/{_folder(parts[name].slot, name)}/{file}"
            for name in sorted(
                parts, key=lambda name: (name != UNPARTITIONED_PART, name)
            )
            for file in parts[name].files
        ]

    def empty_standby(self, live: Parts) -> None:
        """Truncate standby slots that hold data from earlier releases or interrupted runs."""
        table_dir = Folder(self.spark, self.path)
        standby = []
        for slot in (BLUE, GREEN):
            in_use = {
                f"part={name}" for name, part in live.items() if part.slot == slot
            }
            unused = set(table_dir.names(f"slot={slot}/part=*")) - in_use
            stale = [
                name
                for name in unused
                if table_dir.any_name(f"slot={slot}/{name}/part-*")
            ]
            standby += [
                f"slot={slot}/{name}" for name in (stale if in_use else stale and [""])
            ]
        run_concurrently(
            self.spark,
            lambda name: write_empty(self.spark, f"{self.path}/{name}"),
            standby,
        )

    def _files(self, slots: Mapping[str, str]) -> dict[str, list[str]]:
        folders = [_folder(slot, name) for name, slot in slots.items()]
        files_by_dir = Folder(self.spark, self.path).names_in(folders, "part-*")
        return {name: files_by_dir[folder] for name, folder in zip(slots, folders)}

    def _write(self, rows: DataFrame, slots: Mapping[str, str], live: Parts) -> None:
        if self.sorted_by:
            write_export(
                rows,
                self.path,
                self.sorted_by,
                _PARTITION_COLUMNS,
                keep_others=bool(live),
            )
            return
        schema = schema_of(self.schema, **dict.fromkeys(_PARTITION_COLUMNS, TEXT))
        rebalance = self.rebalance and len(slots) > 1
        table = ParquetTable(
            self.spark, self.path, schema, _PARTITION_COLUMNS, rebalance
        )
        if live:
            table.replace(rows)
        else:
            table.overwrite(rows)


def _folder(slot: str, name: str) -> str:
    return f"slot={slot}/part={name}"
