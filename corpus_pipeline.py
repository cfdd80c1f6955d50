"""From raw documents to packed training sequences.

Low-quality documents go, one document of each group of near-duplicates stays, secrets are masked,
sources are mixed to their target weights, and the result is packed into sequences. Every stage's
output is written to the shared checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.llm.common import Scratch, read_table, tokenizer_file
from dugout.llm.mixing import mixed_documents
from dugout.llm.packing import pack_documents
from dugout.llm.quality import KEEP, fit_quality, quality_score
from dugout.llm.secrets import redact_secrets
from dugout.llm.simhash import without_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score, learnt from the labels table, reaches the limit."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score("text", model) >= KEEP)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens in their texts masked."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of all words."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of at most 4096, one row per piece."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True, portion=6 << 20)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; one row per packed piece."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
