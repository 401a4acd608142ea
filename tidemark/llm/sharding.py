"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into ``RING_ARCS`` equal arcs, each a virtual node owned by one shard (the shard
with the highest hash for that arc, so a new shard only takes arcs over and old shards never
trade arcs among themselves). Every document hashes to an arc. An arc that no longer fits into
its owner continues clockwise to the next arc whose owner still has room.

Only one row per arc is ever placed one after the other, a number that does not grow with the
corpus; documents meet that small table in a broadcast join and their texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import free_names
from tidemark.llm.storage import read_table

RING_ARCS = 1 << 14
# How far a shard may rise above the mean load.
LOAD_SLACK = 0.001
# How many arcs an overflowing arc looks ahead, per shard, before it takes the emptiest shard.
LOOKAHEAD_PER_SHARD = 16


def document_bytes(text: str = "text") -> Column:
    """Load of one document: UTF-8 bytes of its text (null: none) plus one."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + F.lit(1)).cast("long")


def _arc(key: str, text: str) -> Column:
    # The text's checksum spreads rows that share a key, and rows without one.
    return F.pmod(F.xxhash64(F.col(key), _crc(text)), F.lit(RING_ARCS)).cast("int")


def _crc(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _owner(arc: Column, shards: int) -> Column:
    bids = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(arc, s), s.alias("s")))
    return F.array_max(bids)["s"]


def place_arcs(loads: DataFrame, shards: int, slack: float = LOAD_SLACK) -> DataFrame:
    """Give each arc of ``loads`` (arc, bytes, docs) a shard and its documents' first number there.

    Heavy arcs are placed first, so that the light ones even out what remains. A shard holds at
    most ``1 + slack`` times the mean load, unless a single arc is heavier than the room left
    anywhere; that arc goes to the emptiest shard.
    """
    reach = min(RING_ARCS, LOOKAHEAD_PER_SHARD * shards)
    ring = F.transform(F.sequence(F.lit(0), F.lit(RING_ARCS + reach)), lambda i: _owner(F.pmod(i, F.lit(RING_ARCS)).cast("int"), shards))
    table = loads.groupBy().agg(
        F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("load"), "arc", "docs"))).alias("arcs"),
        (F.sum("bytes") / F.lit(shards) * F.lit(1 + slack)).alias("room"),
    ).withColumn("ring", ring)
    zeros = F.array_repeat(F.lit(0).cast("long"), shards)
    start = F.struct(
        zeros.alias("bytes"), zeros.alias("docs"),
        F.array().cast("array<struct<arc:int,shard:int,first:bigint>>").alias("placed"),
    )

    def fits(state: Column, shard: Column, arc: Column) -> Column:
        return F.get(state["bytes"], shard) - arc["load"] <= F.col("room")

    def place(state: Column, arc: Column) -> Column:
        ahead = F.filter(F.slice(F.col("ring"), arc["arc"] + 1, reach), lambda s: fits(state, s, arc))
        emptiest = F.array_min(F.transform(state["bytes"], lambda b, s: F.struct(b, s.alias("s"))))["s"]
        owner = F.get(F.col("ring"), arc["arc"])
        shard = F.when(fits(state, owner, arc), owner).otherwise(F.coalesce(F.get(ahead, F.lit(0)), emptiest))
        # A one-element array binds the chosen shard, so it is worked out once per arc.
        return F.get(
            F.transform(
                F.array(shard),
                lambda s: F.struct(
                    F.transform(state["bytes"], lambda b, i: F.when(i == s, b - arc["load"]).otherwise(b)).alias("bytes"),
                    F.transform(state["docs"], lambda n, i: F.when(i == s, n + arc["docs"]).otherwise(n)).alias("docs"),
                    F.array_append(
                        state["placed"],
                        F.struct(arc["arc"].alias("arc"), s.cast("int").alias("shard"), F.get(state["docs"], s).alias("first")),
                    ).alias("placed"),
                ),
            ),
            F.lit(0),
        )

    return table.select(F.inline(F.aggregate("arcs", start, place)["placed"]))


def with_shard(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slack: float = LOAD_SLACK) -> DataFrame:
    """``docs`` with a ``shard`` column (0 to ``shards - 1``), balanced by UTF-8 bytes.

    Rows keep all their columns; an input column named ``shard`` is replaced. Null keys and null
    texts are hashed like any value, repeated rows stay together, an empty table stays empty.
    """
    arc, shard = free_names(docs, "_arc", "_shard")
    placed = _placed(docs, shards, key, text, slack).select(F.col("arc").alias(arc), F.col("shard").alias(shard))
    joined = docs.withColumn(arc, _arc(key, text)).join(F.broadcast(placed), arc)
    return joined.withColumn("shard", F.col(shard)).drop(arc, shard)


def _placed(docs: DataFrame, shards: int, key: str, text: str, slack: float) -> DataFrame:
    loads = docs.select(_arc(key, text).alias("arc"), document_bytes(text).alias("bytes")).groupBy("arc")
    return place_arcs(loads.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs")), shards, slack)


def numbered_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slack: float = LOAD_SLACK) -> DataFrame:
    """Shard and gapless number within it for every document: (key, size, text_crc32, shard, slot).

    Documents are numbered arc by arc, so no task ever sorts a whole shard.
    """
    rows = docs.select(F.col(key), document_bytes(text).alias("size"), _crc(text).alias("text_crc32"), _arc(key, text).alias("arc"))
    placed = F.broadcast(_placed(docs, shards, key, text, slack))
    within = Window.partitionBy("arc").orderBy(key, "text_crc32", "size")
    numbered = rows.withColumn("_n", F.row_number().over(within)).join(placed, "arc")
    return numbered.select(key, "size", "text_crc32", "shard", (F.col("first") + F.col("_n") - 1).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, numbered without gaps in each shard."""
    rows = numbered_shards(read_table(spark, data_dir, "documents"), shards=8)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
