"""Shards of near equal size that can be rebalanced without moving most records.

A record's key is hashed into one of a fixed number of virtual slots, for good.  A small map says
which shard holds each slot.  It is made from the bytes in each slot, kept as a numbered version,
and edited when shards come, go or grow apart: only records of slots that change hands move.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, scratch_path, table_path
from ..sinks.files import hadoop_path

#: Virtual slots.  A map has this many rows, whatever the number of records.
SLOTS = 8192

#: A shard may exceed the mean by this share before slots are moved away from it.
TOLERANCE = 0.01


def slot_of(key: Column | str) -> Column:
    """The slot of a record; it never changes.  A NULL key has one too.

    Keys should be (nearly) unique, such as document ids: all records of one key share a slot.
    """
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_bytes(records: DataFrame, key: str, size: str) -> dict[int, int]:
    """Bytes in each slot that holds any record."""
    totals = records.groupBy(slot_of(key).alias("slot")).agg(F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bytes"))
    return {r.slot: r.bytes for r in totals.collect()}


def edit_map(sizes: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None) -> dict[int, int]:
    """The shard, from 0 to ``shards`` - 1, of each slot.

    Slots keep the shard that ``current`` gives them as long as it exists and is not too full.  The others go, largest
    first, to the shard with the fewest bytes; of equal shards, to the one with the fewest slots.  Then slots move from the fullest
    shard to the emptiest, until no shard exceeds the mean by more than ``TOLERANCE`` or no move would help.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    homeless = []
    for slot in range(SLOTS):
        home = (current or {}).get(slot, shards)
        if home < shards:
            held[home][slot] = sizes.get(slot, 0)
        else:
            homeless.append((sizes.get(slot, 0), slot))
    heap = [(sum(h.values()), len(h), shard) for shard, h in enumerate(held)]
    heapq.heapify(heap)
    for size, slot in sorted(homeless, key=lambda s: (-s[0], s[1])):
        total, n, shard = heap[0]
        held[shard][slot] = size
        heapq.heapreplace(heap, (total + size, n + 1, shard))
    totals = [sum(h.values()) for h in held]
    while (most := max(totals)) * shards > (1 + TOLERANCE) * sum(totals):
        full, empty = totals.index(most), totals.index(min(totals))
        gap = most - totals[empty]
        # Moving half of the gap evens the two out; a slot as large as the gap would only swap them.
        size, slot = min(((size, slot) for slot, size in held[full].items() if 0 < size < gap), key=lambda s: (abs(2 * s[0] - gap), s[1]), default=(0, -1))
        if not size:
            break
        held[empty][slot] = held[full].pop(slot)
        totals[full] -= size
        totals[empty] += size
    return {slot: shard for shard, h in enumerate(held) for slot in h}


def map_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions kept under ``path``, ascending."""
    fs, folder = hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    # A version counts once Spark has marked it as complete.
    complete = fs.globStatus(hadoop_path(spark, f"{path}/version-*/_SUCCESS")[1])
    return sorted(int(f.getPath().getParent().getName().rsplit("-", 1)[1]) for f in complete or [])


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``slot`` and ``shard`` of a version of the map under ``path``, the newest unless ``version`` names one."""
    versions = map_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no slot map under {path!r}")
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version-{versions[-1] if version is None else version}")


def rebalance(records: DataFrame, key: str, size: str, shards: int, path: str) -> int:
    """Fit the newest map under ``path``, or a first one, to the records and the number of shards.

    Returns the number of the version that holds now.  A new one is written only if the map changes;
    earlier versions stay, so that readers of the old layout can finish.
    """
    spark = records.sparkSession
    versions = map_versions(spark, path)
    current = {r.slot: r.shard for r in read_map(spark, path).collect()} if versions else None
    edited = edit_map(slot_bytes(records, key, size), shards, current)
    if edited == current:
        return versions[-1]
    version = versions[-1] + 1 if versions else 1
    rows = spark.createDataFrame(sorted(edited.items()), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version-{version}")
    return version


def place_records(records: DataFrame, key: str, slot_map: DataFrame) -> DataFrame:
    """The place of every record: ``record``, the input row as it is, its ``virtual_slot``, its ``shard`` and its ``place`` there.

    Places count from 0 without gaps, by slot and within a slot by key; repeated rows have a place each.  Rows are numbered slot
    by slot, so no task handles a whole shard.
    """
    checkpoint_dir(records.sparkSession)
    rows = records.select(F.struct("*").alias("record"), slot_of(key).alias("virtual_slot"), F.col(key).alias("_key"))
    counts = rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n")).join(slot_map.withColumnRenamed("slot", "virtual_slot"), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("_key", F.xxhash64("record"))
    numbered = rows.withColumn("i", F.row_number().over(inside) - 1)
    # One row per slot.
    return numbered.join(F.broadcast(starts), "virtual_slot").select("record", "virtual_slot", "shard", (F.col("start") + F.col("i")).alias("place"))


def write_shards(records: DataFrame, key: str, slot_map: DataFrame, path: str) -> None:
    """Write records as Parquet to a folder ``shard=<number>`` each under ``path``, which must be new.

    A column ``shard`` of the records is left out.  A task writes neighbouring slots of one shard or two, so the number of files grows with the data and not with the number of shards.
    """
    homes = slot_map.select(F.col("slot").alias("_slot"), "shard")
    placed = records.drop("shard").withColumn("_slot", slot_of(key)).join(F.broadcast(homes), "_slot")
    placed.repartitionByRange("shard", "_slot").drop("_slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Deal the ``documents`` table out to shards with near equal numbers of bytes.

    Returns ``doc_id``, ``size`` (bytes of the text in UTF-8 and one more, as for a line end), ``text_crc32``, ``law`` (what is kept
    equal: ``bytes``), ``shard``, ``slot`` (the document's place in its shard, from 0), ``grown_shard`` (NULL: another shard takes slots
    by their sizes, not by a rule on ids) and ``virtual_slot``.  A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    checkpoint_dir(spark)
    documents = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    ).checkpoint()
    maps = scratch_path(spark, "slot-map")
    version = rebalance(documents, "doc_id", "size", shards, maps)
    return place_records(documents, "doc_id", read_map(spark, maps, version)).select(
        "record.*", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
