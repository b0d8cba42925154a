"""Repeated passages in texts made up for the test."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from pricepanel.llm.passages import bit_filter, can_hold, find_pieces, remove_passages, repeated_passages, similar_paragraphs
from pricepanel.session import table_store

RNG = random.Random(6)


def sentence(words=12):
    return " ".join(RNG.choice("bcdfgh") + str(RNG.randrange(5000)) for _ in range(words)).capitalize() + "."


def paragraph(sentences=5):
    return " ".join(sentence() for _ in range(sentences))


def test_repeated_passages_are_cut_from_later_documents(spark):
    shared, quoted, common = paragraph(), paragraph(6), paragraph()
    changed = shared.split()
    changed[30] = "other"
    own = [paragraph() for _ in range(60)]
    texts = {
        1: f"{own[1]}\n{shared}\n{own[2]}", 2: f"{own[3]}\n{shared}", 3: f"{own[4]}\n{' '.join(changed)}\n{own[5]}",
        4: f"{own[6]} {quoted} {own[7]}", 5: f"Short start {quoted} {own[8]}", 6: own[9], 7: f"{own[10]}\n{own[10]}",
        8: None, 9: "", 10: "All rights reserved.", 11: "All rights reserved.", 12: shared,
        **{100 + i: f"{own[11 + i]}\n{common}" for i in range(40)},
    }
    rows = [(i, text, "x", 5) for i, text in texts.items()] + [(2, texts[2], "x", 5), (2, own[55], "x", 6), (None, shared, "x", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string, content int").repartition(4)
    passages = repeated_passages(frame)
    found = {(row.doc_id, row.kept_doc_id) for row in passages.collect()}
    assert found == {(2, 1), (3, 1), (12, 1), (5, 4)} | {(100 + i, 100) for i in range(1, 40)}
    left = remove_passages(frame, passages)
    assert left.schema == frame.schema
    result = [(row.doc_id, row.text) for row in left.collect()]
    assert len(result) == len(rows)
    by_id = dict(result)
    for i in (1, 4, 6, 7, 8, 9, 10, 11, 100):
        assert by_id[i] == texts[i]
    assert sorted(text for i, text in result if i == 2) == sorted([own[3] + "\n"] * 2 + [own[55]])
    assert by_id[3] == f"{own[4]}\n{own[5]}"
    assert by_id[12] == ""
    assert by_id[None] == shared
    assert by_id[5] == f"Short start {own[8]}"
    assert by_id[120] == own[31] + "\n"


def test_passages_that_begin_and_end_anywhere(spark):
    words = lambda count: " ".join(RNG.choice("bcdfgh") + str(RNG.randrange(10 ** 6)) for _ in range(count))
    long, lines = words(55), "\n".join(words(4) for _ in range(12))
    own = [words(30) for _ in range(8)]
    texts = {1: f"{own[0]} {long} {own[1]}", 2: f"{own[2]} {long} {own[3]}",
             3: f"{own[4]}\n{lines}\n{own[5]}", 4: f"{own[6]}\n{lines}\n{own[7]}"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {row.doc_id: row.text for row in remove_passages(frame, repeated_passages(frame)).collect()}
    assert left == {1: texts[1], 2: f"{own[2]} {own[3]}", 3: texts[3], 4: f"{own[6]}\n{own[7]}"}


def test_near_copies_among_half_similar_paragraphs(spark):
    words = lambda count: [RNG.choice("bcdfgh") + str(RNG.randrange(10 ** 6)) for _ in range(count)]
    form = [words(12) for _ in range(12)]
    # each notice fills the form's gaps with words of its own; copies change every 19th word or less
    notices = [[word for part in form for word in part + words(3)] for _ in range(150)]
    for notice in notices[:40]:
        copy = list(notice)
        copy[60], copy[130] = words(2)
        notices.append(copy)
    frame = spark.createDataFrame([(i, " ".join(notice)) for i, notice in enumerate(notices)], "doc_id long, text string")
    contents = find_pieces(frame).where("bands is not null").select("doc_id", "content").collect()
    place = {row.content: row.doc_id for row in contents}
    found = {}
    for row in similar_paragraphs(frame, find_pieces(frame), 0.8).collect():
        found.setdefault(row.component, set()).add(place[row.content])
    assert sorted(map(sorted, found.values())) == [[i, 150 + i] for i in range(40)]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    passages = repeated_passages(frame)
    assert passages.count() == 0 and remove_passages(frame, passages).count() == 0


def test_deleted_words_are_exactly_the_repeated_ones(spark):
    """Texts spliced from shared parts of 5 to 60 words; every run of 20 words is looked up by hand."""
    words = lambda count: [RNG.choice("bcdfgh") + str(RNG.randrange(10 ** 6)) for _ in range(count)]
    parts = [words(RNG.randrange(5, 60)) for _ in range(40)]
    texts = []
    for _ in range(80):
        text = []
        for _ in range(8):
            part = RNG.choice(parts)
            cut = RNG.randrange(len(part) // 2)
            text += part[cut:] + words(RNG.choice([0, 1, 6, 30]))
        texts.append(text)
    texts += [texts[3], texts[4]]
    first = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 19):
            first.setdefault(tuple(text[at:at + 20]), i)
    expected = {}
    for i, text in enumerate(texts):
        gone = {at + k for at in range(len(text) - 19) if first[tuple(text[at:at + 20])] < i for k in range(20)}
        expected[i] = [word for at, word in enumerate(text) if at not in gone]
    breaks = lambda text: "".join(word + RNG.choice([" ", " ", " ", ", ", "\n"]) for word in text)
    frame = spark.createDataFrame([(i, breaks(text), i) for i, text in enumerate(texts)], "doc_id long, text string, needed_id int")
    left = {row.doc_id: row.text.replace(",", "").split() for row in remove_passages(frame, repeated_passages(frame)).collect()}
    # a paragraph similar to an earlier one goes as a whole, and these texts hold none with a changed word
    assert left == expected


def test_filter_is_as_small_as_its_values_allow(spark):
    hashes = np.random.default_rng(3).integers(-2 ** 63, 2 ** 63 - 1, 21_000)
    bits = bit_filter(spark.createDataFrame([(int(value),) for value in hashes[:1_000]], "value long"))
    known = can_hold(bits, hashes.view(np.uint64))
    assert bits.nbytes <= 16_384 and known[:1_000].all() and known[1_000:].mean() < 0.04
    none = bit_filter(spark.createDataFrame([], "value long"))
    assert not can_hold(none, hashes.view(np.uint64)).any()


def test_no_table_of_a_step_outlives_it(spark):
    shared = paragraph()
    frame = spark.createDataFrame([(1, shared), (2, f"{paragraph()} {shared}"), (3, shared)], "doc_id long, text string")
    passages = repeated_passages(frame)
    folder = Path(urlparse(table_store(spark)).path) / "passages"
    assert not folder.exists() or not list(folder.iterdir())
    assert {(row.doc_id, row.kept_doc_id) for row in passages.collect()} == {(2, 1), (3, 1)}
