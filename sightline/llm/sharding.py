"""Placing records on shards through a fixed number of virtual slots.

A record's id hashes to one of ``SLOTS`` virtual slots. A small versioned
table says which shard owns each slot. Balancing edits that table: it moves
whole slots from the fullest to the emptiest shard, so most records stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.corpus import number_array, read_corpus, run_folder, stored

SLOTS = 4096
SHARDS = 24


def virtual_slot(record_id: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of each virtual slot; two lists of ``slots`` numbers at any input size."""
    size, rows = [0] * slots, [0] * slots
    for r in (records.groupBy("virtual_slot")
              .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()):
        size[r["virtual_slot"]], rows[r["virtual_slot"]] = r["size"], r["n"]
    return size, rows


def even_map(slots: int = SLOTS, shards: int = SHARDS) -> list[int]:
    """The first version of a map: slots dealt to the shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(owner: Sequence[int], load: Sequence[int], shards: int) -> list[int]:
    """``owner`` edited until moving one slot no longer narrows the gap it works on.

    Each step takes the fullest shard and moves to the emptiest one the slot
    whose load is nearest to half of their difference.
    """
    owner = list(owner)
    held = [0] * shards
    members: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(owner):
        held[shard] += load[slot]
        members[shard].add(slot)
    settled: set[int] = set()
    while len(settled) < shards - 1:
        full = max((s for s in range(shards) if s not in settled), key=lambda s: (held[s], s))
        empty = min(range(shards), key=lambda s: (held[s], s))
        gap = held[full] - held[empty]
        movable = [s for s in members[full] if 0 < load[s] < gap]
        if not movable:
            settled.add(full)
            continue
        slot = min(movable, key=lambda s: (abs(2 * load[s] - gap), s))
        members[full].remove(slot)
        members[empty].add(slot)
        held[full] -= load[slot]
        held[empty] += load[slot]
        owner[slot] = empty
    return owner


def store_map(spark: SparkSession, owner: Sequence[int], path: str, version: int) -> None:
    """Add ``owner`` to the map table at ``path`` as ``version``."""
    (spark.range(0, len(owner), 1, 1)
     .select(F.col("id").cast("int").alias("virtual_slot"),
             F.get(number_array(owner), F.col("id").cast("int")).cast("int").alias("shard"))
     .write.parquet(f"{path}/version={version}"))


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """The shard of every slot in ``version``, by default the newest."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    rows = table.filter(F.col("version") == version).orderBy("virtual_slot").collect()
    return [r["shard"] for r in rows]


def placed(records: DataFrame, owner: Sequence[int], rows_per_slot: Sequence[int]) -> DataFrame:
    """``records`` with their ``shard`` and their position ``slot`` in it, from 0 without gaps.

    A position is the number of rows in the shard's earlier virtual slots plus
    the row's rank inside its own slot, so no shard is ever sorted as a whole.
    """
    start = [0] * len(owner)
    for shard in set(owner):
        own = [s for s, o in enumerate(owner) if o == shard]
        for slot, first in zip(own, accumulate([0] + [rows_per_slot[s] for s in own])):
            start[slot] = first
    rank = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    vslot = F.col("virtual_slot")
    return records.withColumns({
        "shard": F.get(number_array(owner), vslot).cast("int"),
        "slot": F.get(number_array(start), vslot).cast("long") + rank - 1})


def shard_documents(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard, with near-equal bytes per shard.

    The size of a record is its text in UTF-8 plus 8 bytes; a NULL text counts
    as empty. Repeated rows and rows without an id are placed like any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = stored(read_corpus(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id")).alias("virtual_slot")), "records")
    size, rows = slot_loads(records)
    maps = run_folder(spark, "slot-map")
    store_map(spark, even_map(shards=shards), maps, 1)
    store_map(spark, rebalanced(load_map(spark, maps), size, shards), maps, 2)
    return placed(records, load_map(spark, maps), rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
