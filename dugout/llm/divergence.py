"""How far the sources of a language differ in their wording, and by which terms.

Every task counts its documents' terms in memory until the count fills its share, and then spills it as a
run sorted by term. The runs are dealt over shards by term, and each shard merges its runs into
frequencies, one term at a time. Most terms are missing in most sources, so two sources are first compared
as if they shared none. A last pass over the frequencies corrects that for the terms they do share.

All probabilities are whole numbers of billionths and all sums exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.common import Scratch, read_table
from dugout.llm.terms import batches_of, term_codes

#: Bytes of text counted at once, and of counted terms that a task holds before it spills them.
BATCH_BYTES, RUN_BYTES = 8 << 20, 64 << 20
#: Probabilities are counted in billionths.
UNIT = 1_000_000_000

_KEYS = ["lang", "term", "source"]
_ORDER = [(key, "ascending") for key in _KEYS]


def _added_up(counts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(counts).group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return table.rename_columns([*_KEYS, "n", "docs"])


def count_terms(docs: pa.Table) -> pa.Table:
    """Occurrences of every term per lang and source, and the documents that hold it."""
    terms, codes, owners = term_codes(docs["text"].combine_chunks(), digits=False)
    size = max(len(terms), 1)
    groups = docs.select(["lang", "source"]).append_column("row", pa.array(np.arange(len(docs)))).group_by(
        ["lang", "source"], use_threads=False).aggregate([("row", "list")])
    rows = groups["row_list"].combine_chunks()
    group = np.zeros(len(docs), np.int64)
    group[rows.flatten().to_numpy()] = np.repeat(np.arange(len(groups)), rows.value_lengths().to_numpy())
    held, n = np.unique(owners.astype(np.int64) * size + codes, return_counts=True)
    keys, place = np.unique(group[held // size] * size + held % size, return_inverse=True)
    where = pa.array(keys // size)
    return pa.table({"lang": groups["lang"].take(where), "term": terms.take(pa.array(keys % size)).cast(pa.string()),
                     "source": groups["source"].take(where), "n": np.bincount(place, n, len(keys)).astype(np.int64),
                     "docs": np.bincount(place, minlength=len(keys)).astype(np.int64)})


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted terms of a task's documents, spilled in runs sorted by lang, term and source."""
    held = []
    for docs in batches_of(batches, BATCH_BYTES):
        held.append(count_terms(docs))
        if sum(table.nbytes for table in held) > RUN_BYTES:
            held = [_added_up(held)]
            if held[0].nbytes > RUN_BYTES // 2:
                yield from held.pop().sort_by(_ORDER).to_batches()
                pa.default_memory_pool().release_unused()
    if held:
        yield from _added_up(held).sort_by(_ORDER).to_batches()


def whole_terms(batches: Iterator[pa.RecordBatch], fold: Callable[[pa.Table], pa.Table] = lambda rows: rows) -> Iterator[pa.Table]:
    """Sorted rows in portions that never divide a term.

    ``fold`` shortens the rows of a term that goes on beyond its batch, so that a common one stays small.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        last = table.slice(len(table) - 1)
        open_ = pc.and_(pc.equal(table["term"], last["term"][0]), pc.equal(table["lang"], last["lang"][0]))
        start = pc.index(open_, True).as_py()
        if start:
            yield table.slice(0, start).combine_chunks()
        rest = fold(table.slice(start))
    if rest is not None:
        yield rest.combine_chunks()


def _term_starts(table: pa.Table) -> np.ndarray:
    """Whether each sorted row is the first of its lang and term."""
    changed = [pc.not_equal(table[c].combine_chunks()[1:], table[c].combine_chunks()[:-1]) for c in ("lang", "term")]
    return np.concatenate([[True], pc.or_(*changed).to_numpy(zero_copy_only=False)])


def merged_frequencies(least_docs: int):
    """Merges a shard's runs, read in order, into one row per lang, term and source.

    Only terms in at least ``least_docs`` documents of their lang stay. ``lang_n`` counts a term in its whole
    lang, and ``first`` marks one row of each term.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_terms(batches, lambda rows: _added_up([rows])):
            table = _added_up([table]).sort_by(_ORDER)
            first = _term_starts(table)
            term = np.cumsum(first) - 1
            kept = (np.bincount(term, table["docs"].to_numpy()) >= least_docs)[term]
            in_lang = np.bincount(term, table["n"].to_numpy()).astype(np.int64)[term]
            table = table.drop(["docs"]).append_column("lang_n", pa.array(in_lang)).append_column("first", pa.array(first)).filter(pa.array(kept))
            yield from table.to_batches()

    return merge


def gain(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def shared_term_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per two sources, what their shared terms add to a sum that took each term as held by one of them only.

    Rows (lang, term, source, p, none) come in order; ``none`` is the source's p for a term it lacks.
    """
    for table in whole_terms(batches):
        p, none = table["p"].to_numpy(), table["none"].to_numpy()
        term = np.cumsum(_term_starts(table))
        names = [table[c].combine_chunks().dictionary_encode() for c in ("lang", "source")]
        lang, source = (name.indices.to_numpy().astype(np.int64) for name in names)
        sources = len(names[1].dictionary)
        found: dict[int, int] = {}
        for step in range(1, len(term)):  # compares each row with the one ``step`` further on in its term
            a = np.flatnonzero(term[step:] == term[:-step])
            if not len(a):
                break
            for one, other in ((a, a + step), (a + step, a)):
                more = (gain(p[one], p[other]) - gain(p[one], none[other]) - gain(none[one], p[other]) + gain(none[one], none[other]))
                keys, place = np.unique((lang[one] * sources + source[one]) * sources + source[other], return_inverse=True)
                sums = np.zeros(len(keys), np.int64)
                np.add.at(sums, place, more)
                for key, value in zip(keys.tolist(), sums.tolist()):
                    found[key] = found.get(key, 0) + value
        keys = np.array(list(found), np.int64)
        yield from pa.table({"lang": names[0].dictionary.take(pa.array(keys // sources // sources)),
                             "source": names[1].dictionary.take(pa.array(keys // sources % sources)),
                             "item": names[1].dictionary.take(pa.array(keys % sources)),
                             "value": pa.array(list(found.values()), pa.int64())}).to_batches()


def _whole_part(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _billionths(n: Column, total: str, terms: str) -> Column:
    """The smoothed share of a term with ``n`` occurrences, in billionths and at least one."""
    return _whole_part((n + 1).cast("decimal(20,0)") * UNIT, F.col(total) + F.col(terms)) + 1


def _gain(p: str, q: str) -> Column:
    return _whole_part((F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every lang of ``docs`` (lang, source, text).

    A lang keeps the terms that stand in at least ``least_docs`` of its documents. Part ``pair`` ranks the
    lang's other sources by distance: (p - q)^2 / q, rounded down and summed over the kept terms. Part
    ``term`` ranks the source's own terms that it uses more than its lang does, by the same measure, and
    lists the first ``most_terms``. Equal values are in order of their items.

    Null langs, sources and texts count as empty ones. A source without terms is compared like any other; a
    lang that keeps no terms gives distances of 0. Repeated documents count each time, other columns don't
    matter, and an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = docs.mapInArrow(sorted_runs, "lang string, term string, source string, n long, docs long")
    index = scratch.save(runs.repartition("lang", "term").sortWithinPartitions(*_KEYS).mapInArrow(
        merged_frequencies(least_docs), "lang string, term string, source string, n long, lang_n long, first boolean"))
    sums = index.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts"))
    whole = Window.partitionBy("lang")
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").fillna(0, ["total", "firsts"])
    groups = groups.select("lang", "source", "total", F.sum("total").over(whole).alias("lang_total"), F.sum("firsts").over(whole).alias("terms"))
    groups = scratch.save(groups.withColumn("none", F.when(F.col("terms") > 0, _billionths(F.lit(0), "total", "terms"))))
    used = index.join(groups, ["lang", "source"]).withColumns(
        {"p": _billionths(F.col("n"), "total", "terms"), "q": _billionths(F.col("lang_n"), "lang_total", "terms")})

    exact = lambda value: value.cast("decimal(38,0)").alias("value")
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    apart = groups.join(others, "lang").where("source != item")
    unused = apart.select("lang", "source", "item", exact(F.coalesce(F.col("terms") * _gain("none", "item_none").cast("decimal(20,0)"), F.lit(0))))
    held = used.groupBy("lang", "source", "none", "p").agg(F.count("*").cast("decimal(18,0)").alias("times"))
    alone = held.join(others, "lang").where("source != item").select("lang", F.inline(F.array(
        F.struct("source", "item", exact(F.col("times") * (_gain("p", "item_none") - _gain("none", "item_none")))),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 exact(F.col("times") * (_gain("item_none", "p") - _gain("item_none", "none")))))))
    shared = (used.select(*_KEYS, "p", "none").repartition("lang", "term").sortWithinPartitions(*_KEYS)
              .mapInArrow(shared_term_corrections, "lang string, source string, item string, value long")
              .withColumn("value", F.col("value").cast("decimal(38,0)")))
    pairs = unused.unionByName(alone).unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
    own = used.where("p > q").select("lang", "source", F.col("term").alias("item"), _gain("p", "q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked("pair", pairs).unionByName(ranked("term", own).where(F.col("rank") <= most_terms))


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, its distance from every other source and the 200 terms that set it apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
