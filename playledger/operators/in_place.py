"""Deduplicate and enrich large event tables while preserving their partitioning by day.

Logs arrive and are stored partitioned by day. Shuffling by id or customer loses that layout, and
restoring it takes a second shuffle. These helpers shuffle keys instead, and most rows at most once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from playledger.operators.frames import is_broadcastable, lookup, union_all
from playledger.schemas import Feed
from playledger.session import materialize

# Flags rows whose key may be duplicated. False guarantees that the key is unique.
MAYBE_DUPLICATE = "_may_repeat"

_SIEVE_WORDS = 1 << 20
_HASH_BITS = 40
_BITS_PER_KEY = 3
_ROWS_PER_TASK = 500_000
_FREQUENT_SHARE = 0.001
_BOOK_PAGES = 1 << 16
_PAGE_KEYS = 128
_BOOK_CODES = 1 << 14


def repartition_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance rows by `event_date`, splitting large days across partitions."""
    return rows.hint("rebalance", "event_date")


def is_frequent(rows: DataFrame, key: str) -> Column:
    """Return a predicate for hot keys, including null: those in over 0.1% of materialized `rows`.

    Takes one scan and matches at most 1,000 values, which may include false positives.
    """
    hash_sql = f"xxhash64({key})"
    (hashes,) = (
        rows.selectExpr(f"{hash_sql} AS hash")
        .freqItems(["hash"], _FREQUENT_SHARE)
        .first()
    )
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return expr(f"{hash_sql} IN ({hash_literals})" if hashes else "false")


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition materialized rows by `key`, sizing partitions to aggregate without spilling."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, -(-rows.count() // _ROWS_PER_TASK)), key)


class KeyBloomFilter:
    """A Bloom filter that sets three bits for each `key` with at least `times` rows across `dfs`.

    It uses at most `words` 64-bit words regardless of row count, so it can always be broadcast.
    False positives increase as the filter fills up, but there are no false negatives.
    """

    def __init__(
        self,
        key: Sequence[str],
        *dfs: DataFrame,
        times: int = 2,
        words: int = _SIEVE_WORDS,
    ) -> None:
        self._hash = shiftrightunsigned(xxhash64(*key), 64 - _HASH_BITS)
        self._words = words
        hashes = union_all(rows.select(self._hash.alias("hash")) for rows in dfs)
        repeated_hashes = hashes.groupBy("hash").count().filter(col("count") >= times)
        word_index, mask = self._place(col("hash"))
        bitmap = repeated_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._bitmap = materialize(bitmap)

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add the `MAYBE_DUPLICATE` flag, true if all of a key's bits are set, without a shuffle."""
        word_index, mask = self._place(self._hash)
        joined = rows.join(broadcast(self._bitmap), word_index == col("_word"), "left")
        is_set = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
        return joined.withColumn(MAYBE_DUPLICATE, is_set).drop("_word", "_bits")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key count is definitely below `times`, and the rest."""
        flagged = self.marked(rows)
        flag = col(MAYBE_DUPLICATE)
        return flagged.filter(~flag).drop(MAYBE_DUPLICATE), flagged.filter(flag).drop(
            MAYBE_DUPLICATE
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        offsets = [
            (shiftright(key_hash, 6 * n) % 64).cast("int") for n in range(_BITS_PER_KEY)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return shiftright(key_hash, 6 * _BITS_PER_KEY) % self._words, mask


def flag_possible_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag possible duplicates in materialized rows; skip inputs too small to need a Bloom filter."""
    return rows if is_broadcastable(rows) else KeyBloomFilter(key, rows).marked(rows)


def count_distinct_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct materialized row with its `count`; known-unique rows skip the shuffle."""
    if is_broadcastable(rows):
        return rows.groupBy(*rows.columns).count()
    unique_rows, candidates = KeyBloomFilter(key, rows).split(rows)
    return unique_rows.withColumn("count", lit(1)).unionByName(
        candidates.groupBy(*rows.columns).count()
    )


class CodeBook:
    """A dictionary-encoded left join of materialized `events` to `table`, at about six bytes per key.

    Many keys have identical entries, such as subscribers with the same plan and region. The `codes`
    most frequent entries get an integer code, and each key's code is indexed by the key's hash. The
    index has at most `pages` pages of 128 keys (55 MB by default), so it can always be broadcast.

    A key is omitted if its entry has no code, its page is full, it is duplicated in the table, or
    its hash collides with another event key. Lookups for these events are therefore exact.

    Attributes:
        complete: whether every key is covered.
    """

    def __init__(
        self,
        events: DataFrame,
        table: DataFrame,
        on: str,
        pages: int = _BOOK_PAGES,
        codes: int = _BOOK_CODES,
    ) -> None:
        self._page = pmod(xxhash64(on), lit(pages))
        self._line = shiftright(xxhash64(on), 32).cast("int")
        slot_cols = self._page.alias("_page"), self._line.alias("_line")
        entry = struct(*table.drop(on).columns).alias("_entry")
        event_keys = events.select(on).distinct()
        key_entries = materialize(
            event_keys.join(table, on, "left").select(*slot_cols, entry)
        )

        top_entries = (
            key_entries.groupBy("_entry").count().orderBy(desc("count")).limit(codes)
        )
        code = monotonically_increasing_id().cast("short").alias("_code")
        self._entries = materialize(top_entries.coalesce(1).select("_entry", code))

        encoded = key_entries.join(
            broadcast(self._entries), "_entry", "left"
        ).repartition("_page")
        unique_code = when(count("*") == 1, F.max("_code")).alias("_code")
        slots = (
            encoded.groupBy("_page", "_line")
            .agg(unique_code)
            .filter("_code IS NOT NULL")
        )
        page_slots = F.slice(collect_list(struct("_line", "_code")), 1, _PAGE_KEYS)
        self._pages = materialize(
            slots.groupBy("_page").agg(map_from_entries(page_slots).alias("_lines"))
        )
        self.complete = (
            self._pages.select(explode("_lines")).count() == key_entries.count()
        )

    def joined(self, rows: DataFrame) -> DataFrame:
        """Return the event `rows` covered by the codebook, with the lookup table's columns added."""
        decoded = self._coded(rows).join(broadcast(self._entries), "_code")
        return decoded.select(*rows.columns, "_entry.*")

    def left_out(self, rows: DataFrame) -> DataFrame:
        """Return the event `rows` not covered by the codebook."""
        return self._coded(rows).filter("_code IS NULL").drop("_code")

    def _coded(self, rows: DataFrame) -> DataFrame:
        with_pages = rows.join(
            broadcast(self._pages), self._page == col("_page"), "left"
        )
        return with_pages.select(
            *rows.columns, try_element_at("_lines", self._line).alias("_code")
        )


class DayPartitionedEvents:
    """A feed's materialized, day-partitioned `events`, with joins that preserve the partitioning.

    Attributes:
        few: whether the events are small enough that it is better to use a regular join and then
            rebalance into a few files.
    """

    def __init__(self, events: DataFrame, feed: Feed) -> None:
        self._events, self._feed = events, feed
        self.few = is_broadcastable(events)

    @cached_property
    def sizes(self) -> dict[date, int]:
        """Event counts per date, oldest first. Only one row per date is collected."""
        return dict(sorted(self._events.groupBy("event_date").count().collect()))

    def enrich(self, rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
        """Left join `rows` to `table`, shuffling only the rows that a `CodeBook` doesn't cover."""
        if self.few or is_broadcastable(table):
            return lookup(rows, table, on)
        codebook = CodeBook(self._events, table, on)
        if codebook.complete:
            return codebook.joined(rows)
        uncovered = DayPartitionedEvents(codebook.left_out(self._events), self._feed)
        return codebook.joined(rows).unionByName(
            uncovered.lookup(codebook.left_out(rows), table, on)
        )

    def lookup(
        self, rows: DataFrame, table: DataFrame, on: str, how: str = "left"
    ) -> DataFrame:
        """Join `rows`, which are some or all of the events, to a lookup `table` of any size.

        If the table is too large to broadcast, days are split into evenly sized, contiguous
        partitions, and each receives only the entries it needs. Rows with the same key and day are
        co-located, so an entry is sent once per day. Only hot keys are salted, to avoid skew.
        """
        if self.few or is_broadcastable(table) or not self.sizes:
            return lookup(rows, table, on, how)
        num_partitions, partition_id = self._tasks(on)
        key_partitions = self._events.groupBy(on).agg(
            collect_set(partition_id).alias("_task")
        )
        entries = key_partitions.join(table, on).withColumn("_task", explode("_task"))
        entries = entries.repartitionById(num_partitions, "_task").hint("shuffle_hash")
        partitioned = rows.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )
        return partitioned.join(entries, ["_task", on], how).drop("_task")

    def _tasks(self, on: str) -> tuple[int, Column]:
        *offsets, total_rows = accumulate(self.sizes.values(), initial=0)
        parallelism = self._events.sparkSession.sparkContext.defaultParallelism
        partition_size = min(_ROWS_PER_TASK, -(-total_rows // parallelism))
        dates = _array_literal(f"DATE '{day}'" for day in self.sizes)
        day_index = array_position(dates, col("event_date")).cast("int") - 1
        day_offset, day_size = (
            _array_literal(f"{n}L" for n in values)[day_index]
            for values in (offsets, self.sizes.values())
        )
        salt = when(is_frequent(self._events, on), col(self._feed.id_column))
        position = day_offset + pmod(xxhash64(on, salt), day_size)
        return -(-total_rows // partition_size), floor(position / partition_size).cast(
            "int"
        )


def _array_literal(literals: Iterable[str]) -> Column:
    return expr(f"array({', '.join(literals)})")
