"""Licence scan: which licences a text names and how far they restrict its reuse.

An Aho-Corasick automaton runs once over each text's words and finds licence
phrases and identifier tags.  Phrases joined by *and*, *or* or *with*, and the
expressions behind ``SPDX-License-Identifier`` tags, are evaluated with a
shunting-yard parser: *or* lets the reader choose the freer side, *and* binds
both, *with* adds an exception that loosens its licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases that are always reported, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further phrases, written in lower case with single spaces between words.
NOTICE_PHRASES = {
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "public-domain",
    "creative commons attribution": "cc-by", "public domain": "public-domain", "mit license": "mit",
    "apache license": "apache", "bsd license": "bsd", "mozilla public license": "mpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "eclipse public license": "epl", "isc license": "isc", "permission is hereby granted free of charge": "mit",
    "spdx license identifier": "tag",
}

# How far a licence restricts reuse: 0 leaves everything open, 1 forbids it.
RESTRICTION = {
    "public-domain": 0.0, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.15, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4,
    "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nd": 0.8, "cc-by-nc": 0.9, "reserved": 1.0,
}
UNKNOWN_LICENCE = 0.5
EXCEPTION_FACTOR = 0.8

# Beginnings of identifiers in tags, the longer ones before those they start with.
IDENTIFIERS = (("cc-by-nc", "cc-by-nc"), ("cc-by-sa", "cc-by-sa"), ("cc-by-nd", "cc-by-nd"), ("cc-by", "cc-by"),
               ("cc0", "public-domain"), ("unlicense", "public-domain"), ("mit", "mit"), ("isc", "isc"), ("bsd", "bsd"),
               ("apache", "apache"), ("mpl", "mpl"), ("epl", "epl"), ("lgpl", "lgpl"), ("agpl", "agpl"), ("gpl", "gpl"))

TAG = re.compile(r"SPDX-License-Identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)
TAG_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Upper-case letters become lower case, every byte outside words becomes a space.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))

RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def evaluate_expression(tokens: Iterable[str], restriction: Mapping[str, float] = RESTRICTION) -> float | None:
    """Restriction of a licence expression given as words, operators and brackets.

    Broken expressions are read as far as they make sense: stray operators and
    brackets are ignored, and two licences side by side both apply.  None
    without any licence.
    """
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return
        right, left = values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": left * EXCEPTION_FACTOR}[operator])

    after_value = False
    for token in tokens:
        operator = token.lower()
        if operator in PRECEDENCE:
            if not after_value:
                continue
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[operator]:
                apply()
            waiting.append(operator)
            after_value = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if waiting:
                waiting.pop()
        else:
            if after_value:
                while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE["and"]:
                    apply()
                waiting.append("and")
            if token == "(":
                waiting.append("(")
            else:
                values.append(restriction.get(token, UNKNOWN_LICENCE))
            after_value = token != "("
    while waiting:
        apply()
    return max(values) if values else None


def identifier_label(identifier: str) -> str | None:
    """Label of a tag identifier such as ``GPL-3.0-only``, None for an unknown one."""
    name = identifier.lower()
    return next((label for start, label in IDENTIFIERS
                 if name.startswith(start) and name[len(start):len(start) + 1] in ("", "-", "+")), None)


def tag_expression(text: str) -> list[str]:
    """The licence expression at the beginning of a tag's line: labels, operators, brackets and exceptions.

    It ends before the first word that cannot follow, such as the end of a
    comment or running text.
    """
    tokens: list[str] = []
    for token in TAG_TOKEN.findall(text):
        before = tokens[-1].lower() if tokens else "("
        operator = token.lower() in PRECEDENCE
        if token == "(" or not (operator or token == ")"):
            label = token if token == "(" or before == "with" else identifier_label(token)
            if label is None or (before != "(" and before not in PRECEDENCE):
                break
            tokens.append(label)
        elif before == "(" or before in PRECEDENCE:
            break
        else:
            tokens.append(token)
    while tokens and (tokens[-1] == "(" or tokens[-1].lower() in PRECEDENCE):
        tokens.pop()
    return tokens


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in phrases:
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, len(phrase) + 1, phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, phrases: Mapping[str, str] = BASE_PHRASES | NOTICE_PHRASES,
              base: Mapping[str, str] = BASE_PHRASES) -> tuple:
    """Word count, base places, first and last base word, base labels, all labels and restriction of one text."""
    words = b" ".join(text.encode("utf-8", "surrogatepass").translate(TO_WORDS).split())
    if not words:
        return 0, 0, None, None, "", "", 0.0
    line = f" {words.decode('latin-1')} "
    hits = []
    counted = place = 0
    for end, (length, width, phrase, label) in _automaton(tuple(phrases.items())).iter(line):
        # words are counted on from the hit before, or back where a longer phrase began earlier
        start = end - width
        place += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
        counted = start
        hits.append((place, length, phrase, label))
    if not hits:
        return words.count(b" ") + 1, 0, None, None, "", "", 0.0
    places = [place for place, _, phrase, _ in hits if phrase in base]
    labels = {label for _, _, _, label in hits if label != "tag"}
    scores = [evaluate_expression(run) for run in _expressions(hits, line)]
    if any(label == "tag" for _, _, _, label in hits):
        for tag in TAG.findall(text):
            tokens = tag_expression(tag)
            labels |= {token for before, token in zip([""] + tokens, tokens, strict=False)
                       if token not in "()" and token.lower() not in PRECEDENCE and before.lower() != "with"}
            scores.append(evaluate_expression(tokens))
    return (words.count(b" ") + 1, len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted({base[phrase] for _, _, phrase, _ in hits if phrase in base})), ",".join(sorted(labels)),
            max((score for score in scores if score is not None), default=0.0))


def _expressions(hits: list[tuple], line: str) -> Iterator[list[str]]:
    """Licence phrases of a text as expressions: neighbours with one operator word between them belong together."""
    words = None
    run: list[str] = []
    reach = -1
    # at one place the longest phrase wins, and phrases inside it are part of it
    for place, length, _, label in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        if label == "tag" or place + length <= reach:
            continue
        if run and place - reach in (1, 2, 3):
            words = words or line.split()
            between = [word for word in words[reach:place] if word in PRECEDENCE]
            if between:
                run += [between[0], label]
                reach = place + length
                continue
        if run:
            yield run
        run, reach = [label], place + length
    if run:
        yield run


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = BASE_PHRASES | NOTICE_PHRASES,
                  base: Mapping[str, str] = BASE_PHRASES) -> DataFrame:
    """Licence findings of every document's whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (word positions of the first and last of
    them, else NULL), ``base_labels``, ``labels`` and ``score``, the restriction
    from 0 (open, or no licence found) to 1 (all rights reserved).  A NULL or
    empty text has no words and no labels.  Repeated rows stay repeated.
    """
    phrases, base = dict(phrases), dict(base)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text or "", phrases, base) for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), *(list(values) for values in zip(*found, strict=True))] if found else []
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) if isinstance(c, list) else c.cast(f.type)
                     for c, f in zip(columns, RESULT, strict=True)], schema=RESULT)

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,"
              " labels string, score double")
