"""Quotation linking on chats made up for the test."""

from pricepanel.llm.quotations import link_quotations

CHAT = [
    (1, 0, "user", "How do I sort?\nAnd how fast is it?"),
    (1, 1, "assistant", "> how do i  SORT\nUse sorted()."),
    (1, 2, "user", "> > How do I sort?\n> Use sorted().\nThanks!\n\n"),
    (1, 3, "user", ">And how fast is it?\r\nStill open."),
    (1, 4, "assistant", "> Still open.\n> Use sorted().\n> Thanks!\nn log n"),
    (1, 5, "user", None),
    (1, 6, None, "> never written\n>\n"),
    (2, 0, "user", "> How do I sort?\nOther conversation"),
    (None, 3, "user", "> How do I sort?\nNo conversation"),
]


def test_links_threads_and_texts(spark):
    rows = [(*message, "x", 0) for message in CHAT + CHAT[1:2]]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parent_turn string, depth int")
    found = sorted((tuple(row)[:8] for row in link_quotations(frame).collect()), key=lambda r: (r[0] or 0, r[2]))
    assert found == [
        (None, 3, 3, None, 0, 0, "user", "No conversation"),
        (1, 0, 0, None, 0, 0, "user", "How do I sort?\nAnd how fast is it?"),
        (1, 0, 1, 0, 1, 1, "assistant", "Use sorted()."),
        (1, 0, 1, 0, 1, 1, "assistant", "Use sorted()."),
        (1, 0, 2, 1, 2, 2, "user", "Thanks!"),
        (1, 0, 3, 0, 1, 1, "user", "Still open."),
        (1, 0, 4, 3, 2, 3, "assistant", "n log n"),
        (1, 5, 5, None, 0, 0, "user", ""),
        (1, 6, 6, None, 0, 0, None, ""),
        (2, 0, 0, None, 0, 0, "user", "Other conversation"),
    ]


def test_long_thread_and_empty_table(spark):
    rows = [(1, 0, "user", "line 0")] + [(1, i, "user", f"> line {i - 1}\nline {i}") for i in range(1, 40)]
    schema = "conv_id long, turn long, role string, text string"
    found = link_quotations(spark.createDataFrame(rows, schema)).collect()
    assert all(row.depth == row.turn and row.thread_turn == 0 for row in found)
    assert link_quotations(spark.createDataFrame([], schema)).count() == 0
