"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Every source has a target of words. All words of the mix form equal blocks, which go to the sources
by the highest quotients of their targets, and each source's blocks go to its shards the same way by
the words they hold. A shard lists its documents in a seeded random order and gives its quota of
blocks from a seeded block on, starting over at its end where a source is repeated.

Only grouped sums, windows over single shards and equi-joins are used. What is ordered as a whole is
the table of sources, with a row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.common import WORD_PATTERN, Scratch, read_table

#: Words a shard holds on average; a large source has many shards, so that no task orders a whole source.
SHARD_WORDS = 1_000_000
#: Blocks that the smallest target has at least, so that rounding to blocks never takes much of it.
LEAST_BLOCKS = 50


def word_count(text: Column | str) -> Column:
    """Number of words (runs without white space) of a text; null for a null text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def apportion(parties: DataFrame, group: list[str], name: str, votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the group's ``seats`` shared in proportion to ``votes`` by Sainte-Laguë.

    The j-th further seat of a party has the quotient votes / (j + 1/2), and the highest quotients
    win. For S parties and n seats the lowest winning quotient, over votes per seat, lies between
    2n / (2n + S) and 2n / (2n - S). Seats above that range are certain, so only about three for each
    party need ranking, however many seats there are.
    """
    whole = Window.partitionBy(*group)
    doubled, count = 2 * F.col(seats), F.count("*").over(whole)
    fair = F.try_divide(F.col(seats) * F.col(votes), F.sum(votes).over(whole))
    certain = F.when(doubled > count, F.greatest(F.floor(fair * (doubled - count) / doubled - 0.5), F.lit(0)))
    possible = F.floor(F.try_divide(fair * (doubled + count), doubled) - 0.5)
    parties = (parties.withColumns({"fair": F.coalesce(fair, F.lit(0.0)), "possible": F.coalesce(possible, F.lit(-1))})
               .withColumn("certain", F.coalesce(certain, F.lit(0)))
               .withColumn("open_seats", F.col(seats) - F.sum("certain").over(whole)))
    seat = parties.select("*", F.explode_outer(F.when(F.col("possible") >= F.col("certain"), F.sequence(
        "certain", "possible"))).alias("seat"))
    rank = F.row_number().over(whole.orderBy(F.desc_nulls_last(F.col("fair") / (F.col("seat") + 0.5)), name))
    kept = [c for c in parties.columns if c not in ("fair", "possible", "certain", "open_seats")]
    return (seat.withColumn("won", (F.col("seat").isNotNull() & (rank <= F.col("open_seats"))).cast("long"))
            .groupBy(*kept, "certain").agg(F.sum("won").alias("won"))
            .select(*kept, (F.col("certain") + F.col("won")).alias("quota")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: all words shared by weight, at most ``most`` times a
    source's own. Weights go to the sources in code point order, null last, and repeat.

    In order of cap per weight, sources are capped as long as an equal share per weight of what is
    left exceeds their cap; the first share that doesn't is everybody else's.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    share = (F.sum("source_size").over(everything) - earlier("cap")) / (F.sum("weight").over(everything) - earlier("weight"))
    listed = sizes.withColumns({"place": place, "cap": F.col("source_size") * most}).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    fits = F.when(F.col("share") * F.col("weight") <= F.col("cap"), F.col("share"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(0.0))
    return (listed.withColumn("share", share).withColumn("level", level)
            .select("source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).cast("double").alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, block_words: int = 64,
                shard_words: int = SHARD_WORDS, seed: int = 42) -> DataFrame:
    """``docs`` (with doc_id, source and size in words) with source_size, target, taken and copies.

    ``taken`` is the number of a document's words in the mix, repeats counted: up to ``most`` times its
    size, and a multiple of it except where a shard's quota begins or ends. ``copies`` rounds that to
    whole documents, so that a shard's total stays near its quota. Documents without words have 0 of
    both. A null source is a source of its own. Rows with equal doc_id and size may swap places. Columns that have
    the names of new ones are replaced.

    Blocks have ``block_words`` words, or fewer where the smallest target would otherwise be only a few blocks.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    docs = docs.drop("source_size", "target", "taken", "copies").withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    # Both saved tables have a known size, so Spark broadcasts them only while they are small.
    targets = scratch.save(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
                           .withColumnRenamed("source", "_source"))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "doc_id"), F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
    dealt = docs.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("_shard", shard)
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(Window.partitionBy())
    block = F.greatest(F.least(F.floor(smallest / LEAST_BLOCKS), F.lit(block_words)), F.lit(1)).cast("long")
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / F.col("block")).cast("long")
    quotas = apportion(targets.withColumn("block", block).withColumn("blocks", blocks), [], "_source", "target", "blocks")
    held = dealt.groupBy("source", "_shard").agg(F.sum("size").alias("shard_size"))
    held = held.join(quotas.select("_source", "block", F.col("quota").alias("source_quota")), F.col("source").eqNullSafe(F.col("_source")))
    quotas = apportion(held.drop("_source"), ["source"], "_shard", "shard_size", "source_quota")
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), F.ceil(F.col("shard_size") / F.col("block"))) * F.col("block")
    quotas = scratch.save(quotas.where("shard_size > 0").select(
        F.col("source").alias("_source"), F.col("_shard").alias("_in_shard"), "shard_size", first.alias("first"),
        F.least(F.col("quota") * F.col("block"), F.col("shard_size") * most).alias("words")))
    running = (Window.partitionBy("source", "_shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("end", F.sum("size").over(running)).join(
        quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_in_shard")), "left")
    start, size, first = F.col("end") - F.col("size"), F.col("size"), F.col("first")
    # The quota takes whole laps of the shard, then the words from ``first`` up to ``last``, which may lie past the end.
    laps, last = F.floor(F.try_divide("words", "shard_size")), first + F.try_mod("words", "shard_size")
    overlap = lambda low, high: F.greatest(F.least("end", high) - F.greatest(start, low), F.lit(0))
    taken = laps * size + overlap(first, last) + overlap(F.lit(0), last - F.col("shard_size"))
    middle = start + F.floor(size / 2)
    hit = ((middle >= first) & (middle < last)) | (middle < last - F.col("shard_size"))
    given = lambda c: F.coalesce(F.when(size > 0, c), F.lit(0)).cast("long")
    return placed.select(*[F.col(c) for c in docs.columns], "source_size", "target", given(taken).alias("taken"),
                         given(laps + hit.cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it, in whole copies."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row"))
    taken = mix_sources(sized).where("copies > 0")
    return taken.select(F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))), "row").select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = Scratch(spark, "mixing").save(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
