"""Token ids, token files, packing and byte-level BPE against the libraries and exact round trips."""

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textsieve.llm import bytepair, packing, simple8b
from textsieve.llm.tokens import TextEncoder, default_tokenizer, text_encoder
from textsieve.session import new_work_dir


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(default_tokenizer())
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def reference_bpe():
    lines = open(bytepair.default_ranks(), "rb")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=bytepair.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(odd_documents, tokenizer):
    encoder = TextEncoder(default_tokenizer())
    for r in odd_documents.collect():
        assert ids_of(encoder(r.text or "")) == tokenizer(r.text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("aBs't. \n\t1éÉΣσİß́-,　"), max_size=30))
def test_ids_equal_the_library_on_any_text(tokenizer, text):
    assert ids_of(text_encoder(default_tokenizer())(text)) == tokenizer(text)


def test_tokenizers_that_keep_spaces_see_whole_texts():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert not encoder.apart
    assert ids_of(encoder("one two")) == encoder.tokenizer.encode("one two").ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000), st.integers(0, 2**63)), max_size=700))
def test_words_round_trip(ids):
    ids = np.array(ids, np.uint64)
    words, escapes = simple8b.pack_words(ids)
    assert simple8b.unpack_words(words, escapes, len(ids)).tolist() == ids.tolist()


def test_small_ids_share_words():
    words, escapes = simple8b.pack_words(np.ones(600, np.uint64))
    assert (len(words), len(escapes)) == (10, 0)


def test_token_files_hold_documents_in_order(spark, odd_documents, tokenizer):
    path = new_work_dir(spark, "test-files")
    simple8b.write_token_files(odd_documents, default_tokenizer(), 2, path)
    rows = sorted(simple8b.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7, 8]
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    at = 0
    for r in rows:
        assert (r.start, ids_of(r.ids)) == (at, tokenizer(texts[r.doc_id]) + [2])
        at += r.n_tokens


def test_no_documents_give_no_rows(spark, no_documents):
    path = new_work_dir(spark, "test-files")
    simple8b.write_token_files(no_documents, default_tokenizer(), 2, path)
    assert simple8b.read_token_files(spark, path).count() == 0
    assert packing.pack_sequences(no_documents, default_tokenizer(), 2, 64, new_work_dir(spark, "test-packed")).count() == 0
    assert bytepair.encode_bytes(no_documents, bytepair.default_ranks()).count() == 0


@pytest.mark.parametrize("size, windows", [(64, 2), (4096, 32)])
def test_packed_sequences_hold_every_id_once(spark, odd_documents, tokenizer, size, windows):
    work_dir = new_work_dir(spark, "test-packed")
    pieces = packing.pack_sequences(odd_documents, default_tokenizer(), 2, size, work_dir, windows).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
        documents[p.doc_id].append((p.start, p.ids))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at and length > 0
            at += length
    fills = sorted(sum(n for _, n in held) for held in sequences.values())
    assert all(n == size for n in fills[1:]) and fills[0] <= size
    for r in odd_documents.where("doc_id is null or doc_id <> 4").collect():
        assert ids_of(b"".join(ids for _, ids in sorted(documents[r.doc_id]))) == tokenizer(r.text) + [2]
    assert [s for s, _ in sorted(documents[4])] == [0, 0]


def test_byte_pairs_equal_the_library(odd_documents, reference_bpe):
    ranks = bytepair.default_ranks()
    coded = bytepair.decode_bytes(bytepair.encode_bytes(odd_documents, ranks), ranks).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert len(coded) == 10
    for r in coded:
        assert ids_of(r.ids) == reference_bpe.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab eE't\n\r 1 　é\x1cß.!"), max_size=40))
def test_byte_pairs_equal_the_library_on_any_spacing(reference_bpe, text):
    assert ids_of(bytepair.byte_encoder(bytepair.default_ranks())([text])[0]) == reference_bpe.encode_ordinary(text)


def test_given_documents(spark, data_dir, tokenizer, reference_bpe):
    tables = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    files = {r.doc_id: r for r in simple8b.tokenised_documents(spark, tables).collect()}
    coded = {r.doc_id: r for r in bytepair.byte_coded_documents(spark, tables).collect()}
    assert files.keys() == coded.keys() == texts.keys()
    at = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*tokenizer(text), 2], "<u4")
        assert files[doc_id][1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        assert coded[doc_id].n_tokens == len(reference_bpe.encode_ordinary(text))
        at += len(ids)
    packed = packing.packed_documents(spark, tables)
    assert packed.agg(F.sum("length")).first()[0] == at


def test_long_unbroken_strings_take_no_room(tokenizer):
    encode = TextEncoder(default_tokenizer())
    text = " ".join(f"{i}" + "x" * 5000 for i in range(40)) + " short, short***"
    assert ids_of(encode(text)) == tokenizer(text)
    assert set(encode.words) == {"short,", "short***"}


def test_very_long_words_are_encoded_as_the_library_does():
    encoder = bytepair.ByteEncoder(bytepair.default_ranks())
    library = tiktoken.Encoding("ranks", pat_str=bytepair.PATTERN, mergeable_ranks=encoder.merges.ranks, special_tokens={})
    draw = np.random.default_rng(4)
    for n in (900, 1100, 20_000):
        for letters in ("ab", "etaoinshrdlu", "aé日x"):
            word = "".join(draw.choice(list(letters), n))
            assert np.frombuffer(encoder([word])[0], "<u4").tolist() == library.encode_ordinary(word)
    for text in ("7" * 1_000_000, "etaoin" * 170_000):
        assert encoder.merges.decode(encoder([text])[0]) == text.encode()
    assert not encoder.parts and not encoder.words
