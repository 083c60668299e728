"""Deduplication of messages redelivered by a broker, with no limit on the time between duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import shop
from millrace.schemas import Table
from millrace.storage.scratch import materialize
from millrace.storage.store import Transaction

# Offset bitmap with one bit per message: bit ``n`` of ``seen`` represents offset ``64 * block + n``.
SEEN_OFFSETS = Table(
    "seen_offsets",
    "topic string, partition_no bigint, block bigint, seen bigint",
    key=("topic", "partition_no", "block"),
)
_OFFSET_BITMASK_SQL = "shiftleft(1L, int(msg_offset & 63))"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages. Duplicates are detected by ID alone, so only their payloads go through ``distinct``."""
    id_cols = list(shop.MESSAGE_ID)
    dup_ids = materialize(
        messages.groupBy(*id_cols).count().where("count > 1").select(*id_cols)
    )
    deduped = messages.join(dup_ids, id_cols, "left_anti").unionByName(
        messages.join(dup_ids, id_cols, "left_semi").distinct()
    )
    return deduped.select(*messages.columns)


def deduplicate_across_batches(txn: Transaction, messages: DataFrame) -> DataFrame:
    """Return the distinct messages not seen in any earlier batch, and record their offsets as seen.

    A streaming ``dropDuplicates`` would keep a state row per message and shuffle all duplicates of a
    message to one task. Here duplicates are combined before the shuffle, and state is one bit per message.
    """
    key_cols = list(SEEN_OFFSETS.key)
    block = F.shiftright("msg_offset", 6)
    batch_bitmaps = (
        messages.withColumn("block", block)
        .groupBy(*key_cols)
        .agg(F.bit_or(F.expr(_OFFSET_BITMASK_SQL)).alias("seen"))
    )
    if txn.holds(SEEN_OFFSETS):
        batch_bitmaps = txn.cache(batch_bitmaps)
    stored_bitmaps = txn.lookup(SEEN_OFFSETS, batch_bitmaps)
    txn.upsert(
        SEEN_OFFSETS,
        batch_bitmaps.unionByName(stored_bitmaps)
        .groupBy(*key_cols)
        .agg(F.bit_or("seen").alias("seen")),
    )
    joined = (
        deduplicate_messages(messages)
        .withColumn("block", block)
        .join(stored_bitmaps, key_cols, "left")
    )
    return joined.where(f"coalesce(seen, 0) & {_OFFSET_BITMASK_SQL} = 0").select(
        *messages.columns
    )
