"""Packing of documents, on texts and lengths made up for the test."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricepanel.llm.packing import WINDOW, load_encoder, pack_documents, plan_windows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(text):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sample_texts():
    rng = random.Random(3)
    odd = "aAbΣÉé'sSt.,!?-12\x1c\x85   \n漢🙂́İ<|>"
    return [None, "", " ", "It's here, don't stop... Now.", "<|endoftext|> x", "ΑΣ. ΑΣ, a.'s b.. c.,", "word " * 9000,
            *("".join(rng.choices(odd, k=60)) for _ in range(150))]


def test_words_encode_like_the_whole_text():
    texts = sample_texts()
    ids, ends = load_encoder(PATH).encode(pa.array(["cut off", *texts]).slice(1))
    for text, start, end in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[start:end].tolist() == library_ids(text), repr(text)


def unfold(lengths, window):
    """Every piece of the plan, and the same pieces placed one by one by best fit decreasing."""
    placed = []
    plan = sorted(plan_windows(lengths, window))
    for entry, following in zip(plan, [*plan[1:], (None,) * 5], strict=True):
        last = following[1] if following[0] == entry[0] else lengths[entry[0]]
        for number in range(entry[1], last):
            later = number - entry[1]
            placed.append((entry[3] + later // entry[2], entry[4] + later % entry[2] * entry[0], entry[0]))
    room = []
    for length in sorted(Counter(lengths).elements(), reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(window - length)
    return placed, room


def test_plan_is_best_fit_decreasing():
    rng = random.Random(1)
    for trial in range(60):
        window = rng.choice([7, 16, 50, 100])
        lengths = {rng.randint(1, window): rng.randint(1, 9) for _ in range(rng.randint(1, 20))}
        placed, room = unfold(lengths, window)
        assert Counter(length for _, _, length in placed) == Counter(lengths)
        windows = defaultdict(list)
        for sequence, offset, length in placed:
            windows[sequence].append((offset, length))
        filled = []
        for parts in windows.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= window
            filled.append(window - end)
        assert sorted(filled) == sorted(room), trial


def test_pack_documents(spark):
    texts = sample_texts()
    rows = [(i, text, 7) for i, text in enumerate(texts)] + [(3, texts[3], 8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    found = [row.asDict() for row in pack_documents(frame, PATH).collect()]
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in found:
        by_document[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
    assert set(by_document) == set(range(len(texts)))
    assert len(by_document[3]) == 2
    for doc_id, pieces in by_document.items():
        ids = np.array([*library_ids(texts[doc_id]), 2], dtype="<u4")
        assert sum(piece["length"] for piece in pieces) == len(ids) * (2 if doc_id == 3 else 1)
        for piece in pieces:
            assert piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(ids[piece["start"]:piece["start"] + piece["length"]].tobytes())
    for pieces in by_sequence.values():
        end = 0
        for piece in sorted(pieces, key=lambda piece: piece["offset"]):
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= WINDOW


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
