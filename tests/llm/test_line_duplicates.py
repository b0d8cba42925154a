"""Repeated lines in small texts, compared with a loop over all lines."""

import random
import re

from pricepanel.llm.line_duplicates import drop_repeated_lines, line_bitmaps

SPACE = " \t\n\x0b\f\r"


def by_hand(rows):
    """Expected text and counts of every row."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(key(line)) < 10 or first[key(line)] == doc_id]
        found.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def in_order(rows):
    return sorted(rows, key=repr)


def test_lines_of_random_texts(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choice(["Alpha", "beta", "Ökonom", "été", "x"]) for _ in range(rng.randrange(1, 5))) for _ in range(200)]
    pad = lambda line: rng.choice(["", " ", "\t", "\x0b ", "\r"]) + rng.choice([line, line.upper(), line]) + rng.choice(["", "\r", "  "])
    rows = [(i, "\n".join(pad(rng.choice(lines)) for _ in range(rng.randrange(1, 150)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (3, rows[3][1]), (3, "another text\nalpha beta alpha beta"), (None, rows[5][1]),
             (503, "\n".join([lines[0] * 3] * 5000 + ["the last line is new"])), (504, "\n".join([lines[0] * 3] * 5000)),
             (505, " non-breaking spaces stay "), (506, "non-breaking spaces stay"), (-7, "the last line is new")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = drop_repeated_lines(frame)
    assert in_order(tuple(r) for r in found.collect()) == in_order(by_hand(rows))
    bitmaps = {(r.doc_id, r.n_dropped): r.kept for r in line_bitmaps(frame).collect()}
    assert len(bitmaps[504, 5000]) == -(-5000 // 62) and bitmaps[504, 5000][0].bits == 0


def test_common_line_in_every_document_and_clashing_columns(spark):
    rows = [(i, f"a line that all documents hold\nown words {i}", i, "x") for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept long, `key.x` string")
    found = drop_repeated_lines(frame)
    assert found.columns == ["doc_id", "text", "kept", "key.x", "n_lines", "n_dropped"]
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts == {i: rows[0][1] if i == 0 else f"own words {i}" for i in range(3000)}
    assert drop_repeated_lines(frame.limit(0)).count() == 0
