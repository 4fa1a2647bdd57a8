"""Token counts of texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import common
from ringlake.llm.encoders import encoder

BATCH_BYTES = 8 << 20


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """docs with n_tokens, the number of ids that the tokenizer gives the text.

    Batches hold about equal numbers of bytes whatever the texts' lengths, and
    long texts are cut where the tokenizer starts a new word anyway, so memory
    stays bounded and counts stay exact.  A null text counts as empty, with 0
    tokens.  Columns pass through, but for one named n_tokens, which is replaced.
    """
    schema = common.with_fields(docs.schema, "n_tokens long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer_file)
        for batch in common.by_bytes(batches, text, BATCH_BYTES):
            counts = pa.array(model.lengths(common.texts_of(batch, text)), pa.int64())
            yield common.with_columns(batch, schema.names, {"n_tokens": counts})

    return docs.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    docs = common.table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, common.tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
