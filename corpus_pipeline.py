"""Turns raw documents into a training corpus: clean, without duplicates, mixed by source, as token ids.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import byte_pairs, common, mixing, quality, repeated_text, simhash


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier bad than good."""
    labels = common.table(spark, data_dir, "labels").where(~quality.held_out())
    model = quality.train(docs, labels)
    return quality.score(docs, model).where("score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, also where rows share ids or have none."""
    rows = common.numbered(docs, "_row")
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row").alias("key"), "text")
    others = simhash.near_duplicates(keyed, "key").where("component_id._row <> key._row").select("key._row")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes that occur more than once."""
    left = repeated_text.remove_repeated(docs, as_text=True)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mixing.mix(docs, mixing.repetition_rates(docs)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace texts by their token ids, with the digests of the text and of what its ids decode to."""
    ranks = common.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    texts = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    encoded = common.saved(byte_pairs.encode(texts, ranks), "token-ids")
    return byte_pairs.decode(encoded, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table after all stages; each stage's result is written to the shared work folder."""
    docs = common.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = common.saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
