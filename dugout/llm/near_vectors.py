"""Near-duplicate embeddings by random-hyperplane hashing, exact cosines and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import Scratch, components, read_table
from dugout.llm.vectors import is_finite, matrix


def sign_keys(embeddings: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """Per vector and table the signs of its products with ``bits`` random directions, as one number."""
    planes = np.random.default_rng([seed, embeddings.shape[1]]).standard_normal((embeddings.shape[1], tables * bits))
    return ((embeddings @ planes > 0).reshape(-1, tables, bits) * (1 << np.arange(bits))).sum(-1)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, bits: int = 18, tables: int = 32,
                           seed: int = 42) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): n_links, component_id and kept.

    Vectors of one label and length link at a cosine of at least ``least``. Candidates share all signs
    in some table: with the defaults a pair at exactly 0.98 is missed once in 100,000 times, a closer
    one less often; raise ``bits`` and ``tables`` together for more rows per label. Equal vectors are
    searched once and count as linked. Vectors without a label or a direction (null, zero, or with
    null or non-finite numbers) have no links and are components of their own.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    rows = vectors.select("vec_id", "label", "embedding", F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g"))
    same = ["label", "h", "g"]
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0))
    points = scratch.save(usable.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"),
                                                     F.first("embedding").alias("embedding")))

    def keys(embeddings: pa.Array, sizes: pa.Array) -> pa.Array:
        sizes, out = sizes.to_numpy(), np.zeros((len(sizes), tables), np.int64)
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            out[alike] = sign_keys(matrix(embeddings.take(pa.array(alike))), bits, tables, seed)
        return pa.array(list(out), pa.list_(pa.int64()))

    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = matrix(a), matrix(b)
        a, b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))
        return pa.array((a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)))

    size = F.size("embedding")
    hashed = scratch.save(points.select("node", "label", size.alias("size"), F.posexplode(
        F.arrow_udf(keys, "array<long>")("embedding", size)).alias("table", "key")))
    a, b = hashed.alias("a"), hashed.alias("b")
    bucket = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("label", "size", "table", "key")]
    met = a.join(b, [*bucket, F.col("a.node") < F.col("b.node")]).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    side = lambda c: points.select(F.col("node").alias(c), F.col("embedding").alias(f"{c}_vector"), F.col("copies").alias(f"{c}_copies"))
    links = scratch.save(met.join(side("a"), "a").join(side("b"), "b")
                         .where(F.arrow_udf(cosine, "double")("a_vector", "b_vector") >= least).select("a", "b", "a_copies", "b_copies"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b_copies").alias("n")),
                             F.struct(F.col("b").alias("node"), F.col("a_copies").alias("n"))))
    linked = links.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.n").alias("others"))
    found = (points.drop("embedding").join(linked, "node", "left").join(components(scratch, links.select("a", "b")), "node", "left")
             .select(*same, "node", "copies", "others", "component"))
    own = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    out = rows.select("vec_id", *same, own.alias("own")).join(found, same, "left")
    component = F.coalesce(F.when(F.col("own"), F.coalesce("component", "node")), "vec_id")
    links_of = F.when(F.col("own"), F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
    return out.select("vec_id", F.coalesce(links_of, F.lit(0)).cast("long").alias("n_links"),
                      component.cast("long").alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and whether it is the one to keep, for every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
