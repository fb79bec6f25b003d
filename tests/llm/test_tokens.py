"""Counts, ids and shards against the tokenizer libraries run on the whole text."""

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm import byte_bpe, pieces
from postsieve.llm.byte_bpe import encode_any, encode_batches, encoded_documents, id_digests, load_encoding, ranks_file
from postsieve.llm.elias_fano import EliasFano
from postsieve.llm.token_counts import count_tokens, load_tokenizer
from postsieve.llm.token_shards import WordEncoder, read_token_shards, write_token_shards

# Made-up texts: runs of white space, control characters, joined scripts, special strings.
TEXTS = [None, "", " ", "  a  b ", "it's\n\n x<|endoftext|> y <|startoftext|>", "a ́b é  c\x1c d\x85 e\0 f",
         "Größe 12345 !!! ??\t\tz", "你好 İI ΣΣ Σ", "one two three " * 400, "x" * 3000, "same", "same"]
ALPHABET = st.text(alphabet="Theßà\xc0ñªµÿ.,ab'sé1! \n\t 　\x1ć<|>\0", max_size=40)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


@pytest.fixture(autouse=True)
def short_segments(monkeypatch):
    monkeypatch.setattr(pieces.segments, "__defaults__", (50,))


@settings(max_examples=300, deadline=None)
@given(ALPHABET)
def test_pieces_encode_like_the_whole_text(text):
    parts = [p for _, segment in (x for b in pieces.segments([text], 7) for x in b)
             for p in pieces.split_before_spaces(segment)]
    assert "".join(parts) == text
    plain = load_encoding(ranks_file())
    assert [i for p in parts for i in plain.encode_ordinary(p)] == plain.encode_ordinary(text)
    tokenizer = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    whole = tokenizer.encode(text, add_special_tokens=False).ids
    assert [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids] == whole


@settings(max_examples=300, deadline=None)
@given(st.lists(ALPHABET, max_size=4))
def test_words_encode_like_the_whole_text(texts):
    tokenizer = load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    ids, bounds = WordEncoder(tokenizer)(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_counts(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    got = {r.doc_id: r.n for r in documents.select("doc_id", count_tokens(documents.text, path).alias("n")).collect()}
    tokenizer = load_tokenizer(path)
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}


def test_byte_bpe_round_trip(documents):
    encoding = load_encoding(ranks_file())
    encoded = encoded_documents(documents, ranks_file())
    rows = {r.doc_id: r for r in encoded.collect()}
    digests = {r.doc_id: r for r in id_digests(encoded).collect()}
    for i, text in enumerate(TEXTS):
        ids = encoding.encode_ordinary(text or "")
        assert rows[i].ids == ids and bytes(rows[i].decoded) == (text or "").encode()
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(ALPHABET)
def test_gaps_encode_like_the_whole_text(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "_LONG_GAP", re.compile(byte_bpe._LONG_GAP.pattern.replace("10000", "2")))
        assert encode_any(text, ranks_file()) == load_encoding(ranks_file()).encode_ordinary(text)


def test_endless_white_space(spark):
    texts = [f"a{gap * 2_000_000}{end}" for gap in " \t\n" for end in ("", "b c")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encoded_documents(table, ranks_file()).collect():
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_remembered_pieces_are_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "MAX_REMEMBERED_CHARS", 100)
    encoder = pieces.PieceEncoder(pieces.split_before_spaces, lambda new: [len(p) for p in new])
    for k in range(20):
        assert [list(v) for _, v in encoder.values([(0, f"{k:060} a")])] == [[60, 2]]
        assert sum(map(len, encoder._known)) <= 162


def test_encoding_needs_no_more_memory_for_larger_batches(monkeypatch):
    monkeypatch.setattr(pieces.segments, "__defaults__", (pieces.BATCH_BYTES,))
    text = " ".join(f"made{k}up" for k in range(400))
    ids, peaks = load_encoding(ranks_file()).encode_ordinary(text), []
    for n in (1_000, 4_000):
        batch = pa.array([text] * n)
        tracemalloc.start()
        assert sum(part.to_numpy(False)[-1].tolist() == ids and len(part) for part in encode_batches(iter([batch]), ranks_file())) == n
        left, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        peaks.append(peak)
        assert left < 100_000  # remembered pieces are gone
    assert peaks[1] < 1.2 * peaks[0]


def test_shards_give_back_every_document(spark, documents, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    extra = spark.createDataFrame([(None, "no id"), (-7, "a"), (3, "again")], "doc_id long, text string")
    manifest = write_token_shards(documents.union(extra), f"file://{tmp_path}/shards", path, end_id=2)
    rows = read_token_shards(manifest).orderBy("start").collect()
    tokenizer, expected, start = load_tokenizer(path), {}, 0
    for doc_id, text in [*enumerate(TEXTS), (None, "no id"), (-7, "a"), (3, "again")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.setdefault(doc_id, []).append(np.array(ids, "<u4").tobytes())
    assert [r.doc_id for r in rows] == [None, -7, *sorted([*range(len(TEXTS)), 3])]
    for r in rows:
        assert r.start == start and bytes(r.ids) in expected[r.doc_id]
        start += len(r.ids) // 4


def test_empty_corpus(spark, documents, tmp_path):
    none = documents.limit(0)
    assert encoded_documents(none, ranks_file()).count() == 0
    manifest = write_token_shards(none, f"file://{tmp_path}/none", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert read_token_shards(manifest).count() == 0


@given(st.lists(st.integers(0, 10**12), max_size=300), st.booleans())
def test_elias_fano(values, dense):
    values = np.array(sorted(v % 50 if dense else v for v in values), dtype=np.int64)
    coded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert coded.select(np.arange(len(values))).tolist() == values.tolist()
