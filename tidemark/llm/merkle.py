"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are leaves, ordered by key within groups such as languages. Up to ``FANOUT`` neighbours are
hashed into a parent, level by level, until each group has one digest; those digests are hashed
into the root in the same way. A row is checked by hashing it with its siblings on every level:
if the result is the root, neither the row nor its place has changed.

On every level, lag and lead columns at fixed offsets hold a node's siblings, and the first child
of each run writes the parent. A window never spans more than one run, so a group may hold most
of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.ordering import STRETCH, numbered
from tidemark.llm.storage import stored

FANOUT = 8
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: str | Column) -> Column:
    """SHA-256 of the parts joined together, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(values: Sequence[str | Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` when null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, digest) with their run, slot and the digests before and after them in it."""
    run = Window.partitionBy("tree", "run")
    rows = nodes.withColumns({"run": F.floor(F.col("place") / FANOUT), "slot": F.col("place") % FANOUT})
    rows = rows.withColumn("run_length", F.count("*").over(run))
    in_order = run.orderBy("place")
    before = [F.when(F.col("slot") >= n, F.lag("digest", n).over(in_order)) for n in range(FANOUT - 1, 0, -1)]
    after = [F.when(F.col("slot") + n < F.col("run_length"), F.lead("digest", n).over(in_order)) for n in range(1, FANOUT)]
    # The only node of a tree is its root and has no parent.
    alone = (F.col("run") == 0) & (F.col("run_length") == 1)
    return rows.select(*nodes.columns, "run", "slot", alone.alias("alone"), F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, from the leaves to one root for each tree."""
    levels = [leaves]
    while not levels[-1].where("place > 0").isEmpty():
        first = _with_siblings(levels[-1].select("tree", "place", "digest")).where("slot = 0")
        parent = F.when(F.col("alone"), F.col("digest")).otherwise(digest("digest", "after"))
        levels.append(stored(first.select("tree", F.col("run").alias("place"), parent.alias("digest")), "merkle_level"))
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the columns of ``above`` (tree, steps and others), each level's siblings put before its steps."""
    found = above.withColumn("run", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        step = F.array(F.struct("before", "after"))
        rows = _with_siblings(nodes).join(found, ["tree", "run"])
        steps = F.when(F.col("alone"), F.col("steps")).otherwise(F.concat(step, F.col("steps")))
        found = rows.withColumn("steps", steps).drop("run", "slot", "alone", "before", "after")
        if nodes is not levels[0]:
            found = found.drop("digest").withColumnRenamed("place", "run")
    # A level of single nodes only is leaf and root at once.
    return found if len(levels) > 1 else levels[0].join(above, "tree")


def with_proofs(rows: DataFrame, leaf: str, key: str, group: str) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` and ``steps``, the siblings on each level up to the root.

    ``leaf`` names the column with each row's digest. Within a group, rows go by ``key`` (null
    first), equal keys by digest; groups go by name (null first). Repeated rows are leaves of their
    own. An empty table gives no rows. Input columns with the names of new ones are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "steps")]
    packed = rows.select(
        F.struct(*kept).alias("row"), F.col(leaf).alias("digest"), F.col(key).alias("key"),
        # Null sorts before any name, the empty one included.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
    )
    leaves = numbered(packed, "tree", ["key", "digest"]).select("tree", F.col("position").alias("place"), "digest", "row")
    groups = _levels(stored(leaves, "merkle_leaves"))
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _levels(stored(numbered(tops, "tree", ["name"]).withColumnRenamed("position", "place").drop(STRETCH), "merkle_groups"))
    root = top[-1].select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
    subroots = _descend(top, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")
    return _descend(groups, subroots).select("row.*", "subroot", "root", "steps")


def folded(leaf: str | Column, steps: str | Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(steps: str | Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))
