"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of ``2**SCHEDULE_BITS`` slots. Slot ``k`` belongs to the source whose share
of the cumulative weights holds the ``k``-th van der Corput point, so every stretch of the sequence
is close to the target weights, not only the whole. A source too small to hold a point joins the
slot that its share falls into. The documents of a source, in shuffled order, form a stream of
words; its target is cut into equal blocks, one for each of its slots, so that it contributes its
target to the word at any corpus size. A source that is asked for more words than it has starts
again from the front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import free_names
from tidemark.llm.storage import read_table, stored

SCHEDULE_BITS = 17
WORD = r"[^\x20\x09-\x0D]+"
# Hash ranges that each source's shuffled order is cut into, so that no task sorts a whole source.
RANGES_PER_SOURCE_BITS = 10


def word_count(text: str = "text") -> Column:
    """Number of words split by ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words each source contributes: (source_key, source, source_size, target).

    Sources take the ``weights`` in turn, ordered by code point with null last, and share out the
    whole corpus. No target exceeds ``max_repeats`` times its source; the excess is shared by
    weight among the others. That level is found in closed form: with sources sorted by limit
    over weight, those before some point are at their limit and the rest share what is left.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    ranked = (
        sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1))
        .withColumn("limit", F.col("source_size") * max_repeats)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    )
    target = F.least(F.col("level") * F.col("weight"), F.col("limit")).cast("double")
    return ranked.select("source_key", "source", "source_size", "place", "total", target.alias("target"))


def whole_target() -> Column:
    """The target in whole words."""
    return F.round("target").cast("long")


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: (source_key, slot, block), ``block`` counting each source's slots from 0.

    The van der Corput points of a whole period are the multiples of ``2**-SCHEDULE_BITS``, each
    once. A source therefore owns a run of multiples, and reversing the bits of each gives its slot.
    A share between two multiples owns none and uses the lower one along with that one's owner.
    """
    slots = 1 << SCHEDULE_BITS
    upto = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # Rounded first: the sum of the targets may miss the total by floating-point error.
    end = F.greatest(F.ceil(F.round(F.sum("target").over(upto) / F.col("total") * slots, 4)), F.lit(1))
    runs = targets.where("total > 0").withColumn("end", end).withColumn("start", F.coalesce(F.lag("end").over(Window.orderBy("place")), F.lit(0)))
    runs = runs.where(whole_target() > 0).withColumn("start", F.least("start", F.col("end") - 1))
    points = runs.select("source_key", F.explode(F.sequence(F.col("start"), F.col("end") - 1)).alias("point"))
    bits = F.reverse(F.lpad(F.bin("point"), SCHEDULE_BITS, "0"))
    scheduled = points.select("source_key", F.conv(bits, 2, 10).cast("long").alias("slot"))
    block = F.row_number().over(Window.partitionBy("source_key").orderBy("slot")) - 1
    return scheduled.withColumn("block", block.cast("long"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed sequence, one row per stretch of a document that a slot takes.

    Columns: key, size, source, source_size, target, row (position of the document in its
    source's hash range), slot, repeat (0 for the first pass over the source), first_word, words.
    A document that no slot takes has one row with a null slot and no words. Null texts have no
    words; a null source is a source of its own; repeated rows count one by one; the result
    depends on the rows alone, not on their order or partitioning.
    """
    shuffle_key = F.xxhash64(F.col(key), F.lit("mix"))
    sizes = stored(
        docs.select(
            F.col(key).alias("key"), F.col(source).alias("source"),
            F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"),
            word_count(text).alias("size"), shuffle_key.alias("order"),
            F.shiftrightunsigned(shuffle_key, 64 - RANGES_PER_SOURCE_BITS).alias("range"),
        ),
        "mix_sizes",
    )
    targets = stored(source_targets(sizes, weights, max_repeats), "mix_targets")
    slots = slot_schedule(targets)
    taken = slots.groupBy("source_key").agg(F.count("*").alias("blocks"))

    before = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.select("source_key", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("range_start"))
    within = Window.partitionBy("source_key", "range").orderBy("order", "key", "size")
    placed = (
        sizes.withColumn("row", F.row_number().over(within))
        .withColumn("start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(ranges, ["source_key", "range"])
        .join(targets.drop("source", "place").join(taken, "source_key", "left"), "source_key")
        .withColumn("start", F.col("start") + F.col("range_start"))
        .withColumn("quota", whole_target())
    )

    # Whole numbers throughout: block b holds the words from b * quota / blocks, rounded down, to the next block's.
    def block_start(block: Column) -> Column:
        return F.call_function("div", block * F.col("quota"), F.col("blocks"))

    def block_of(word: Column) -> Column:
        return F.call_function("div", (word + 1) * F.col("blocks") - 1, F.col("quota"))

    def blocks_in(repeat: Column) -> Column:
        first = F.col("start") + repeat * F.col("source_size")
        last = F.least(first + F.col("size"), F.col("quota")) - 1
        found = F.when((F.col("size") > 0) & (first <= last), F.sequence(block_of(first), block_of(last))).otherwise(F.array().cast("array<bigint>"))
        return F.transform(found, lambda b: F.struct(repeat.cast("int").alias("repeat"), b.alias("block")))

    passes = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), blocks_in))
    pieces = placed.withColumn("piece", F.explode_outer(passes)).select("*", "piece.repeat", "piece.block")
    # The schedule has a fixed number of slots, whatever the corpus size, and at most one more row for each source.
    mixed = pieces.join(F.broadcast(slots), ["source_key", "block"], "left")
    doc_start = F.col("start") + F.col("repeat") * F.col("source_size")
    from_word = F.greatest(doc_start, block_start(F.col("block")))
    to_word = F.least(doc_start + F.col("size"), block_start(F.col("block") + 1))
    return mixed.select(
        F.col("key").alias(key), "size", F.col("source").alias(source), "source_key", "source_size", "target", "range", "row", "slot", "repeat",
        (from_word - doc_start).alias("first_word"),
        F.coalesce(to_word - from_word, F.lit(0)).cast("long").alias("words"),
    )


def words_taken(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """What the mix takes from each document: (key, size, source_size, target, taken, slots).

    ``taken`` counts the words of all repeats; ``slots`` lists the slot in which each repeat begins.
    """
    # The leading columns are those the rows are already partitioned by.
    document = ["source_key", "range", "row", key, "size", "source_size", "target"]
    # A source's blocks follow its slots, so the first slot of a repeat holds its beginning.
    repeats = mixed.groupBy(*document, "repeat").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    begun = F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("repeat", "slot")))
    rows = repeats.groupBy(*document).agg(F.sum("words").alias("taken"), F.array_sort(begun)["slot"].alias("slots"))
    return rows.select(key, "size", "source_size", "target", "taken", "slots")


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` in the order of the mix, each repeated, or left out, as the mix takes it.

    A document appears as often as the mix takes it, to the nearest whole number, and each time
    where the schedule begins it, so that every stretch of the result is near the target weights.
    Documents without words carry nothing to mix; they stay once, anywhere. Rows that share a key
    share one decision.
    """
    own, place, slot = free_names(docs, "_key", "_place", "_slot")
    taken = words_taken(mix_sources(docs, key=key, **options), key).groupBy(F.col(key).alias(own))
    copies = F.when(F.sum("size") == 0, 1).otherwise(F.round(F.sum("taken") / F.sum("size"))).cast("int")
    planned = taken.agg(copies.alias("copies"), F.max("slots").alias("slots")).where("copies > 0")
    anywhere = F.pmod(F.xxhash64(own), F.lit(1 << SCHEDULE_BITS))
    slots = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: F.coalesce(F.get("slots", i), F.get("slots", F.lit(0)), anywhere))
    planned = planned.select(own, slots.alias(place))
    joined = docs.join(planned, docs[key].eqNullSafe(planned[own])).withColumn(slot, F.explode(place))
    return joined.orderBy(slot, F.xxhash64(own, F.lit("order"))).select(*[docs[c] for c in docs.columns])


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when its source's share follows the weights 5, 2, 1."""
    return words_taken(mix_sources(read_table(spark, data_dir, "documents")))
