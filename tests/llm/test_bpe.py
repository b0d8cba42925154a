"""Byte-level BPE against the public library, on texts made up for the test."""

import hashlib
import os
import random

import pytest
import tiktoken

from pricepanel.llm.bpe import SPLIT_PATTERN, PerfectHash, encode_documents, load_codec, read_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ALPHABET = "aaabbeeethn  'sÉßñ漢字🙂́\x1c\x85 \n\r\t0129½.,!?-_<|>‍"


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_vocabulary(PATH), special_tokens={})


def sample_texts():
    rng = random.Random(5)
    texts = ["", " ", "\n\n  x", "<|endoftext|>", "It's they'll  do  ", "the " * 3000, "ab" * 2000, "É" * 50]
    return texts + ["".join(rng.choices(ALPHABET, k=rng.randrange(200))) for _ in range(400)]


def test_encoding_matches_the_library_and_decodes_back(library):
    texts = sample_texts()
    codec = load_codec(PATH)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids == library.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()


def test_perfect_hash_is_minimal_and_rejects_other_keys():
    keys = [str(i).encode() for i in range(5000)]
    hashed = PerfectHash(keys)
    assert hashed.find(keys).tolist() == list(range(5000))
    assert sorted(hashed.places.tolist()) == list(range(5000))
    assert (hashed.find([b"x%d" % i for i in range(5000)]) == -1).all()
    assert PerfectHash([]).find([b"a"]).tolist() == [-1]


def test_documents(spark, library):
    texts = [None, *sample_texts()[:20], "the "]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), PATH, True).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
