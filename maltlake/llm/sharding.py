"""Balanced, stable assignment of documents to shards using Maglev consistent hashing.

Each shard has a preference permutation over the slots of a prime-sized lookup table, and shards
claim their next free slot in round-robin order. Slot counts differ by at most one, and adding or
removing a shard remaps little more than that shard's share of the keys. See Eisenbud et al.,
"Maglev: a fast and reliable software network load balancer", NSDI 2016.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from maltlake.llm.batches import text_or_empty
from maltlake.sinks.writers import write_partitioned

TABLE_SLOTS = 65_537
# Capped because the table is broadcast. This is enough to balance 10,000 shards to within 1%.
MAX_TABLE_SLOTS = 1_048_573


def shard_names(n_shards: int) -> list[str]:
    """Return shard names that remain stable when more shards are added."""
    return [f"shard-{shard_id:05d}" for shard_id in range(n_shards)]


def build_lookup_table(shards: Collection[str], slots: int = TABLE_SLOTS) -> list[str]:
    """Return the shard assigned to each slot, independent of the order of ``shards``."""
    names = sorted(set(shards))
    if not 0 < len(names) <= slots <= MAX_TABLE_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"Need 1 <= shards <= slots <= {MAX_TABLE_SLOTS}, with slots a prime"
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle([(name, _iter_slot_preferences(name, slots)) for name in names])
    for name, preferences in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame,
    shards: Collection[str],
    slots: int = TABLE_SLOTS,
    key: Column | None = None,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, using a broadcast lookup table to avoid a shuffle.

    The slot is the hash of ``key`` modulo ``slots``. The default key is the id, which avoids skew
    from hot sources or duplicate texts. Null ids fall back to the text, with null treated as empty.
    Duplicate rows get the same shard. Existing ``slot`` and ``shard`` columns are replaced.
    """
    if key is None:
        key = F.coalesce(F.col("doc_id").cast("string"), text_or_empty())
    shard_by_slot = build_lookup_table(shards, slots)
    lookup = pa.table(
        {"slot": pa.array(range(slots), pa.int32()), "shard": shard_by_slot}
    )
    hashed = docs.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    hashed = hashed.drop("shard")
    lookup = docs.sparkSession.createDataFrame(lookup)
    return hashed.join(F.broadcast(lookup), hashed["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(
    docs: DataFrame, path: str, shards: Collection[str], slots: int = TABLE_SLOTS
) -> DataFrame:
    """Write the documents to a new ``path``, partitioned by shard, and read the result back."""
    sharded = assign_shards(docs, shards, slots)
    write_partitioned(sharded, path, "shard")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _iter_slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Yield a shard's slot permutation. ``slots`` is prime, so any step visits every slot once."""
    offset = xxh64_intdigest(shard, 1) % slots
    step = xxh64_intdigest(shard, 2) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
