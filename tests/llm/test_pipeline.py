"""The corpus pipeline from end to end, and rows without ids in token files."""

import hashlib
import os

import numpy as np
import pytest

import corpus_pipeline
from ringlake.llm import common, token_files

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")


@needs_tokenizers
def test_pipeline_keeps_texts_whole_through_their_ids(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = {r.doc_id for r in common.table(spark, data, "documents").select("doc_id").collect()}
    got = corpus_pipeline.run(spark, data).collect()
    assert len(docs) / 3 < len(got) and {r.doc_id for r in got} <= docs
    assert all(r.text_sha256 == r.decoded_sha256 for r in got)
    empty = hashlib.sha256(b"").hexdigest()
    assert all((r.text_sha256 == empty) == (len(r.token_ids) == 0) for r in got)


@needs_tokenizers
def test_token_files_hold_rows_without_ids(spark):
    docs = spark.createDataFrame([(3, "sea"), (None, "wind"), (-2, None), (3, "sea"), (None, "")], "doc_id long, text string")
    files = token_files.write_token_files(docs, common.tokenizer_path("word_bpe_49k.json"), end_id=1)
    got = token_files.read_token_files(files).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in got) == [(False, 0), (False, 0), (True, -2), (True, 3), (True, 3)]
    order = sorted(got, key=lambda r: r.start)
    assert [r.doc_id for r in order] == [None, None, -2, 3, 3]
    assert all(np.frombuffer(r.token_ids, np.uint32)[-1] == 1 for r in got)


def test_packed_codes_are_read_back():
    draw = np.random.default_rng(4)
    ids = np.minimum(draw.geometric(0.02, 200_001), 999).astype(np.uint16)
    lengths = token_files.code_lengths(np.bincount(ids, minlength=1000))
    for count in (0, 1, 1024, 70_000, len(ids)):
        data, starts = token_files.packed_bits(ids[:count], lengths)
        assert token_files.unpacked(data, starts, lengths, count).tolist() == ids[:count].tolist()
