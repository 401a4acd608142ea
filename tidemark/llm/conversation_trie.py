"""Prefix trie of conversations: which openings they share, and what sharing them would save.

A node is a distinct sequence of first turns. Identical conversations are collapsed into one
weighted sequence with the list of those that end there; sequences that are a proper prefix of
another are told from leaves by an anti-join; the weighted prefixes are then added up per node.

A sequence is known by its depth and two 64-bit numbers, the exclusive-or of hashes of its turns
and their places. They can be added up in parts, so neither a very long conversation nor a very
common one has to pass through one task. Only the hash over a node's list of endings is worked
out in one go; its input arrives as few rows of many ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.ordering import STRETCH, SUM, XOR, numbered, running
from tidemark.llm.storage import stored

NODE = ["depth", "a", "b"]
# Conversation ids written into one row of an endings list, at most.
IDS_PER_ROW = 512
NO_ENDINGS = hashlib.sha256(b"").hexdigest()


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _turns(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation, two hashes of turn and place, and its number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"), word_count(text).alias("words"))
    placed = numbered(rows, "conv_id", ["turn", "said"])
    return placed.select("conv_id", STRETCH, (F.col("position") + 1).alias("depth"), F.xxhash64("position", "said").alias("a"), F.xxhash64("said", "position").alias("b"), "words")


def _hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids; a node's rows arrive together and in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = key, hashlib.sha256(ids.encode())
        yield _ending_rows(done)
    if node:
        yield _ending_rows([(*node, state.hexdigest())])


def _ending_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"])


def _endings(whole: DataFrame) -> DataFrame:
    """Per node that conversations end at: the hash over their ids in ascending order."""
    part = F.floor(F.col("conv_id") / IDS_PER_ROW)
    texts = whole.groupBy(*NODE, part.alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    in_order = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return in_order.mapInArrow(_hash_endings, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id`` (smallest conversation that starts so), ``depth`` (turns; 0 is the root),
    ``parent_conv_id`` (that of the opening one turn shorter, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless openings at or below this one), ``saved_tokens`` (words
    that need not be processed again if every opening at or below is processed once) and
    ``ends_sha256`` (of the ids, ascending and comma-joined, of conversations that end here).

    Turns go by ``turn``, null first, equal ones by a hash of their content; repeated rows are
    turns of their own. A null role or text counts as empty, and rows without a conv_id are left
    out. ``conversations`` (conv_id) may name further conversations without any turn. Without any
    conversation there is no row.
    """
    said = stored(_turns(turns), "turns")
    whole = said.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        whole = ids.join(whole, "conv_id", "full").select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in NODE])
    whole = stored(whole, "whole_conversations")

    # Identical conversations become one weighted sequence, kept by its smallest conversation.
    sequences = whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    kept = said.join(sequences.select("conv_id", F.col("depth").alias("length"), "weight"), "conv_id")
    turn = kept.select("*", F.col("a").alias("turn_a"), F.col("b").alias("turn_b"))
    openings = running(turn, "conv_id", "depth", XOR, {"a": F.col("turn_a"), "b": F.col("turn_b")}).select(
        "conv_id", STRETCH, "length", "weight", *NODE, "words",
        F.col("a").bitwiseXOR(F.col("turn_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("turn_b")).alias("up_b"),
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = sequences.select(
        "conv_id", F.lit(-1).alias(STRETCH), F.col("depth").alias("length"), "weight", *[zero.alias(c) for c in (*NODE, "words")], none.alias("up_a"), none.alias("up_b")
    )
    openings = stored(openings.unionByName(roots), "openings")

    inner = openings.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = openings.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min_by(STRETCH, "conv_id").alias(STRETCH), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.max("words").alias("words"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
    )
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "nodes")

    # Each node's saving belongs to its smallest conversation, whose nodes are the deepest on its
    # path. A node gets all that the conversations through it own, less what lies above the node.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("owned"))
    through = openings.join(owned, "conv_id").groupBy(*NODE).agg(F.sum("owned").alias("all_owned"))
    above = running(nodes, "conv_id", "depth", SUM, {"upto": F.col("saved")})
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    full = above.join(through, NODE).join(children, NODE, "left").join(_endings(whole), NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left")
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        (F.col("all_owned") - F.col("upto") + F.col("saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDINGS)).alias("ends_sha256"),
    )
