"""Placing rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.  The shards
take turns claiming their next free slot until the table is full, so that all own almost
equally many slots, and a shard that comes or goes moves few of the others' slots.  A row
belongs to the shard that owns the slot of its key's hash.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots; a prime, and over 100 times the number of shards for even shares.
SLOTS = 65_537


def claimed_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of its owner.  ``slots`` is a prime."""
    places, steps = [], []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        places.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    owners = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owners[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        owners[places[shard]] = shard
    return owners


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard`` for every slot."""
    owners = F.split(F.lit(",".join(map(str, claimed_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def add_shard(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, by the value of column ``key``.

    Equal keys share a shard, and so do all rows whose key is null.  The table that is
    broadcast has ``slots`` rows, whatever the input.  Both columns
    replace existing ones of the same name.
    """
    table = F.broadcast(slot_table(rows.sparkSession, shards, slots))
    rows = rows.withColumn("_slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")).drop("slot", "shard")
    return rows.join(table, F.col("_slot") == F.col("slot"), "left").drop("_slot")
