"""Corpus operators against plain statements of their results, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ringlake.llm import (byte_pairs, common, encoders, mixing, piecewise, quality, repeated_text, simhash,
                          token_counts, token_files, top_k, warc)
from ringlake.llm.suffix_array import suffix_array

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")
DOCS = "doc_id long, text string, source string, n_tokens string"


def _texts():
    draw = random.Random(5)
    words = ["sea", "Wind", "über", "12", "don't", "日本", "\n", "harbour", "light", "quay"]
    plain = [" ".join(draw.choices(words, k=n)) for n in (1, 2, 40, 90, 400)]
    return [None, "", " ", *plain, plain[3], plain[4] + " end", plain[2] * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "a", None][i % 3], "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_suffix_array_equals_sorting():
    draw = random.Random(1)
    for size in (0, 1, 2, 30, 200):
        for letters in (1, 2, 5):
            values = [draw.randrange(letters) for _ in range(size)]
            assert suffix_array(np.array(values, np.int64)).tolist() == sorted(range(size), key=lambda i: values[i:])


def test_repeated_windows_need_little_memory():
    draw = np.random.default_rng(4)
    texts = np.repeat(draw.integers(97, 123, (1000, 448)).astype(np.uint8), 4, axis=0)
    texts[np.arange(4000), draw.integers(0, 448, 4000)] = 65
    ends = np.zeros(4000, np.int32), np.full(4000, 448, np.int32)
    tracemalloc.start()
    found = repeated_text.repeated_windows(np.repeat(np.arange(1000), 4), texts, *ends, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.any(axis=1).mean() > 0.9
    assert peak < 20 * texts.nbytes


@pytest.mark.parametrize("most_contexts", [0, repeated_text.MOST_CONTEXTS])
def test_repeated_passages_equal_brute_force(docs, no_docs, most_contexts):
    data = {i: (t or "").encode() for i, t in enumerate(_texts())}
    seen = Counter(d[i:i + 200] for d in data.values() for i in range(len(d) - 199))
    got = {r.doc_id: r for r in repeated_text.remove_repeated(docs, most_contexts=most_contexts).collect()}
    assert got.keys() == data.keys()
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 199):
            if seen[text[at:at + 200]] > 1:
                gone[at:at + 200] = True
        assert bytes(got[i].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert got[i].n_removed == gone.sum()
    assert repeated_text.remove_repeated(no_docs).count() == 0


def test_repeated_rows_and_ids_are_texts_of_their_own(spark):
    draw = random.Random(4)
    one, two, shared = ("".join(draw.choices("abcdefgh ", k=n)) for n in (500, 600, 300))
    rows = [(1, one), (1, shared + two), (2, shared), (3, two[:150]), (4, two[300:]), (4, two[300:]), (None, one[:250])]
    got = repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), as_text=True).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted(
        [(1, one[250:]), (1, two[:300]), (2, ""), (3, two[:150]), (4, ""), (4, ""), (0, "")])


def test_one_row_of_each_near_duplicate_group_is_kept(spark):
    draw = random.Random(12)
    one, two, three, four = (" ".join(str(draw.randrange(10**6)) for _ in range(60)) for _ in range(4))
    rows = [(7, one), (7, one), (7, one), (9, one), (7, two), (8, three), (None, three), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(7, one), (7, two), (8, three), (None, four)])
    cleaned = corpus_pipeline.remove_repeated_passages(spark, kept.withColumn("n_chars", F.length("text").cast("long")), "")
    assert Counter(r.text for r in cleaned.collect()) == Counter([one, two, three, four])


def test_near_duplicate_groups_equal_brute_force(docs, no_docs):
    prints = {i: simhash.text_fingerprint(t or "") % (1 << 64) for i, t in enumerate(_texts())}
    group = {i: i for i in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    got = {r[0]: (r[1] % (1 << 64), r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_fingerprint_links_lose_no_group(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << i for i in draw.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4, 5)}
    near = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}

    def groups(pairs):
        found = {v: v for v in values}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(found[a], found[b])
                changed |= found[a] != low or found[b] != low
                found[a] = found[b] = low
        return found

    signed = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    got = {tuple(v % (1 << 64) for v in r[:2]) for r in simhash.links(signed).collect()}
    assert groups(got) == groups(near)


def test_top_k_equals_brute_force(spark):
    draw = random.Random(3)
    vectors = [(i, [draw.randrange(-9, 10) for _ in range(6)]) for i in range(120)] + [(500, [0] * 6), (501, [0] * 6)]
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in top_k.top_k(rows.where("vec_id % 50 = 0"), rows, 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    for query, one in vectors:
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(one, v)), i) for i, v in vectors if i != query)
            assert got[query] == scores[:7]
    assert top_k.top_k(rows.where("false"), rows).count() == 0


def test_embeddings_with_gaps_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    got = top_k.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(r.vec_id, list(r.vector)) for r in got] == [(1, [512, -2])]


def test_classifier_separates_held_out_texts(spark):
    draw = random.Random(4)
    kinds = (["clear", "careful", "measured", "prose"], ["buy", "now", "click", "free"])
    rows = [(i, " ".join(draw.choices(kinds[i % 2] + ["the", "a", "of"], k=20))) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400)]) > 0.95
    assert got[400] == got[401] and all(0 <= s <= 1 for s in got.values())
    unlabelled = quality.train(docs, labels.where("false"))
    assert {r.score for r in quality.score(docs, unlabelled).collect()} == {0.5}


def test_mix_repeats_by_rate_and_is_reproducible(spark, no_docs):
    docs = spark.range(6000).selectExpr("id as doc_id", "'some text' as text", "if(id % 3 = 0, null, 'b') as source", "7 as copy")
    rates = spark.createDataFrame([(None, 2.5), ("b", 0.5)], "source string, rate double")
    rows = mixing.mix(docs, rates).select("doc_id", "source", "copy").collect()
    count = Counter(r.source for r in rows)
    assert abs(count[None] / 2000 - 2.5) < 0.2 and abs(count["b"] / 4000 - 0.5) < 0.06
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows)
    assert sorted(map(tuple, mixing.mix(docs.repartition(7), rates).select("doc_id", "copy").collect())) == sorted((r.doc_id, r.copy) for r in rows)
    assert mixing.mix(no_docs, mixing.repetition_rates(no_docs)).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b%", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 90_000),
             (6, "u", "\x1f\x8b\x08 not a record")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(rows), split_bytes=150).collect()}
    assert len(got) == len(pages)
    first = {}
    for page, url, html in pages:
        payload, record = (html or "").encode(), got[page]
        same = first.setdefault(payload, page)
        assert (record.url, record.payload_bytes, record.payload_digest) == (url, len(payload), warc.base32_sha1(payload))
        assert (record.record_type, record.refers_to) == (("response", None) if same == page else ("revisit", same))
        assert same != page or bytes(record.payload) == payload
    assert warc.read_archives(warc.write_archives(rows.where("false"))).count() == 0


def test_piecewise_fingerprints_follow_edits():
    draw = random.Random(6)
    text = " ".join(str(draw.randrange(10**6)) for _ in range(2000))
    other = " ".join(str(draw.randrange(10**6)) for _ in range(2000))
    own, again, changed, far, empty = piecewise.fingerprints([text, text, text[:9000] + other[:900] + text[9000:], other, ""])
    assert own == again and empty == "4::"
    same, near, apart = piecewise.likeness([own] * 3, [again, changed, far])
    assert same == 1 and near > 0.6 and apart < near
    assert piecewise.edited("abcde", "xyz") == "abcxy" and piecewise.edited("abcdef", "x") == "abcx"


def test_short_texts_are_like_their_half_replaced_ones():
    draw = random.Random(9)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=40)) for _ in range(400)]
    own = piecewise.fingerprints(texts)
    changed = piecewise.fingerprints([piecewise.edited(t, n) for t, n in zip(texts, texts[1:] + texts[:1])])
    near, apart = piecewise.likeness(own, changed), piecewise.likeness(own, own[1:] + own[:1])
    assert (near > 0).mean() > 0.9 and near.mean() > 3 * apart.mean()


def test_ranges_are_cut_without_texts(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string")
    plan = piecewise._in_ranges(rows, 2)._jdf.queryExecution().executedPlan().toString()
    cut_by = re.search(r"rangepartitioning\((.*)", plan)[1]
    assert "id#" in cut_by and "text#" not in re.sub(r"xxhash64\(text#\d+, 42\)", "", cut_by)


@pytest.mark.parametrize("range_bytes", [300, 1 << 20])
def test_each_text_meets_the_next_one_across_ranges(spark, range_bytes):
    draw = random.Random(8)
    rows = [(i // 2 if i < 20 else i, " ".join(str(draw.randrange(10**6)) for _ in range(20))) for i in range(40)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordered = docs.orderBy(F.col("doc_id").desc_nulls_last(), F.xxhash64(F.coalesce("text", F.lit("")))).collect()
    texts = [r.text or "" for r in ordered]
    changed = [piecewise.edited(t, n) for t, n in zip(texts, texts[1:] + texts[:1])]
    expected = Counter((r.doc_id, hashlib.sha256(c.encode()).hexdigest()) for r, c in zip(ordered, changed))
    got = piecewise.compare_with_next(docs, range_bytes=range_bytes).collect()
    assert Counter((r.doc_id, r.edited_sha256) for r in got) == expected


@needs_tokenizers
def test_byte_pairs_equal_the_public_library(docs, no_docs):
    import tiktoken
    ranks = common.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    model = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    texts = _texts()
    got = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert len(got) == len(texts)
    for r in got:
        assert np.frombuffer(r.token_ids, np.uint32).tolist() == model.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    assert byte_pairs.encode(no_docs, ranks).count() == 0


@needs_tokenizers
def test_a_very_long_word_is_encoded_as_by_the_public_library(spark):
    import tiktoken
    ranks = common.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    model = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    word = "".join(random.Random(6).choices("abcdeinorst", k=100_000))
    ids = byte_pairs.encode(spark.createDataFrame([(word,)], "text string"), ranks).first().token_ids
    assert np.frombuffer(ids, np.uint32).tolist() == model.encode_ordinary(word)


@needs_tokenizers
def test_remembered_pieces_take_bounded_memory():
    model = encoders.TextEncoder(common.tokenizer_path("word_bpe_49k.json"))
    # Only what is remembered matters here, not the ids.
    model._small, model._encode = None, lambda texts: [[len(t)] for t in texts]
    tracemalloc.start()
    for i in range(300):
        assert model.ids([f"{i}".ljust(1 << 20, "x")])[0].tolist() == [1 << 20]
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 200 << 20


@needs_tokenizers
def test_accented_words_are_encoded_without_the_slow_path():
    from tokenizers import Tokenizer
    path = common.tokenizer_path("word_bpe_49k.json")
    public, model = Tokenizer.from_file(path), encoders.TextEncoder(path)
    latin = [chr(i) for i in range(0x20, 0x250)]
    draw = random.Random(4)
    words = [*latin, *["".join(draw.choices(latin, k=draw.randrange(2, 9))) for _ in range(20_000)], "Größe", "L'ÉTÉ", "İstanbul"]
    slow, encode = [], model._encode
    model._encode = lambda texts: slow.extend(texts) or encode(texts)
    ids, ends = model.ids(words)
    expected = public.encode_batch(words, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [e.ids for e in expected]
    assert not [piece for piece in slow if piece.isprintable() and "<|" not in piece]


@needs_tokenizers
def test_pipeline_decodes_its_token_ids(spark, docs):
    texts = _texts()
    for r in corpus_pipeline.encode_texts(spark, docs, "").collect():
        assert r.decoded_sha256 == r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert (len(r.token_ids) > 0) == bool(texts[r.doc_id])


@needs_tokenizers
def test_counts_and_token_files_equal_the_public_library(docs, no_docs):
    from tokenizers import Tokenizer
    texts = [t or "" for t in _texts()]
    counter = common.tokenizer_path("byte_bpe_50k.json")
    model = Tokenizer.from_file(counter)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, counter).collect()}
    assert got == {i: len(model.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}

    writer = common.tokenizer_path("word_bpe_49k.json")
    model = Tokenizer.from_file(writer)
    files = token_files.write_token_files(docs, writer, end_id=1, text_bytes=4000)
    start = 0
    for r in token_files.read_token_files(files).orderBy("doc_id").collect():
        ids = model.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert (r.start, hashlib.md5(r.token_ids).digest()) == (start, hashlib.md5(np.array(ids, np.uint32).tobytes()).digest())
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, writer, end_id=1)).count() == 0
