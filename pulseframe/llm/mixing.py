"""Mixing of sources to target weights, by a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled and laid end to end, and that stream is cut into blocks of
equal numbers of words. A slot of the mix belongs to the source into whose share of the cumulative
target weights its golden-ratio point falls. These points fill the interval evenly at any length,
so every stretch of the mix has close to the target shares. The slots of a source take its blocks
in order, and start over when they run out.

Everything is DataFrame operations. No window or group holds a whole source: streams are put in
order by ranges of a hash, and only the totals of the ranges are summed up by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseframe.llm.storage import stored
from pulseframe.llm.words import WORD

BLOCK_WORDS = 1024
#: A document is taken at most so many times.
MOST_REPEATS = 3
#: Ranges of the shuffle order for each source: one range holds about 1/4096 of a source.
ORDER_RANGES = 4096
#: The mix is ranked by runs of so many slots, and points find their source by so many cells.
RUN_SLOTS = 4096
CELLS = 4096
#: More slots than the count of golden-ratio points in an interval ever falls short of its share.
SPARE_SLOTS = 20
GOLDEN_RATIO = 0.6180339887498949


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources get the weights in turn, by code point, null last, and share all words by weight. A
    target stops at MOST_REPEATS times its source's size; what is over is shared again by weight
    among the others. In order of size per weight the capped sources come first, so the last
    round of sharing is found by running sums over the sources, without a loop.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    cap = F.col("source_size") * F.lit(float(MOST_REPEATS))
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(
        by_cap.rowsBetween(0, Window.unboundedFollowing)
    )
    shared = weighted.withColumn("cap", cap).withColumn("level", level)
    # The first source that is not capped sets the level for all after it.
    free = F.col("level") * F.col("weight") <= F.col("cap")
    shared = shared.withColumn("shared", F.min(F.when(free, F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"])
    return shared.select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target")
    )


def streams(docs: DataFrame) -> DataFrame:
    """The rows (doc, source, size) with `start`, the words before each one in its source's shuffled stream."""
    order = F.xxhash64("source", "doc", "size")
    rows = docs.withColumn("order", order).withColumn("range", F.pmod("order", F.lit(ORDER_RANGES)))
    ranges = rows.groupBy(F.col("source").alias("own"), F.col("range").alias("at")).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("own").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("own", "at", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("source", "range").orderBy("order", "doc").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(ranges, F.col("source").eqNullSafe(F.col("own")) & (F.col("range") == F.col("at")))
        .select("doc", "source", "size", (F.col("first") + F.col("before")).alias("start"))
    )


def schedule(targets: DataFrame) -> DataFrame:
    """(slot, source, block, words): the block that each slot of the mix takes, and how much of it.

    Slots go on until every source has reached its target. A source that is there earlier takes
    no more, and its last block is cut so that the target is met to the word.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    total = F.sum("wanted").over(Window.partitionBy())
    size, wanted = F.col("source_size"), F.col("wanted")
    shares = (
        targets.withColumn("wanted", F.round("target").cast("long"))
        .where("wanted > 0")
        .withColumn("upto", F.sum("wanted").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) / total)
        .withColumn("since", F.coalesce(F.lag("upto").over(by_name), F.lit(0.0)))
        .withColumn("blocks", F.ceil(size / BLOCK_WORDS))
        .withColumn("needed", F.floor(wanted / size) * F.col("blocks") + F.ceil(wanted % size / BLOCK_WORDS))
    )
    slots = shares.agg(F.max((F.col("needed") + SPARE_SLOTS) / (F.col("upto") - F.col("since"))).alias("slots"))
    points = (
        slots.select(F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("slots") / RUN_SLOTS))).alias("run"))
        .repartition("run")
        .select("run", F.explode(F.sequence(F.col("run") * RUN_SLOTS, (F.col("run") + 1) * RUN_SLOTS - 1)).alias("slot"))
        .withColumn("point", F.col("slot") * GOLDEN_RATIO % 1.0)
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    )
    # Cells of the interval turn the search for a point's source into a join on equal keys.
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("since") * CELLS), F.floor(F.col("upto") * CELLS))))
    taken = points.join(cells, "cell").where("point >= since and point < upto")

    runs = taken.groupBy(F.col("source").alias("own"), F.col("run").alias("at")).agg(F.count("*").alias("slots"))
    earlier = Window.partitionBy("own").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("own", "at", F.coalesce(F.sum("slots").over(earlier), F.lit(0)).alias("first"))
    turn = F.row_number().over(Window.partitionBy("source", "run").orderBy("slot")) - 1
    before = F.floor(F.col("rank") / F.col("blocks")) * size + F.col("block") * BLOCK_WORDS
    return (
        taken.withColumn("turn", turn)
        .join(runs, F.col("source").eqNullSafe(F.col("own")) & (F.col("run") == F.col("at")))
        .withColumn("rank", F.col("first") + F.col("turn"))
        .withColumn("block", F.col("rank") % F.col("blocks"))
        .withColumn("words", F.least(F.lit(BLOCK_WORDS), size - F.col("block") * BLOCK_WORDS, wanted - before))
        .where("words > 0")
        .select("slot", "source", "block", "words")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How many words of each document a mix takes, so that its sources have target weights.

    `docs` has doc (any type that can be hashed and ordered), source and size in words. Returns
    those with source_size, target (the words the mix wants from the source) and taken (the words
    it takes from the document, repeats counted). Every row gives one row. Documents without
    words take part with nothing, a null source is a source of its own, and the result depends
    on the rows alone, not on their order.
    """
    targets = stored(source_targets(docs, weights), "targets")
    rows = stored(streams(docs.select("doc", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))), "streams")
    blocks = schedule(targets).groupBy(F.col("source").alias("own"), "block", "words").agg(F.count("*").alias("times"))

    end = F.col("start") + F.col("size")
    first = F.col("block") * BLOCK_WORDS
    overlap = F.greatest(F.lit(0), F.least(end, first + F.col("words")) - F.greatest(F.col("start"), first))
    parts = rows.where("size > 0").withColumn(
        "part", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))
    )
    taken = (
        parts.join(blocks, F.col("source").eqNullSafe(F.col("own")) & (F.col("part") == F.col("block")), "left")
        .groupBy("doc", "source", "size", "start")
        .agg(F.coalesce(F.sum(F.col("times") * overlap), F.lit(0)).alias("taken"))
        .drop("start")
        .union(rows.where("size = 0").select("doc", "source", "size", F.lit(0).cast("long")))
    )
    targets = targets.withColumnRenamed("source", "own")
    return taken.join(targets, F.col("source").eqNullSafe(F.col("own"))).select(
        "doc", "source", "size", "source_size", "target", "taken"
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The documents as the mix takes them: a row for each time that one is taken.

    Documents are taken whole. Where the mix ends within one, it is taken if more than half of it is wanted, so a
    source misses its target by half a document at most. Documents that the mix does not need are left out. Rows that
    share id, source and text share what is taken from them evenly.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("doc"), "source", count_words(F.col("text")).alias("size"))
    times = F.round(F.avg("taken") / F.min("size")).cast("long")
    plan = (
        mix_sources(rows.select("doc", "source", "size"), weights)
        .where("size > 0")
        .groupBy(F.col("doc").alias("own"), F.col("source").alias("of"))
        .agg(times.alias("times"))
        .where("times > 0")
    )
    taken = rows.join(plan, F.col("doc").eqNullSafe(F.col("own")) & F.col("source").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")
