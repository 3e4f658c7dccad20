"""Removal of repeated passages against a direct search over all windows."""

from __future__ import annotations

import re

from conftest import executed_plan

from tapflow.llm.line_dedup import repeated_lines, without_repeated_lines


def sentences(line):
    """The line's sentences with the blank after each."""
    ends = [m.end() for m in re.finditer(r"""[^\W_]{2}[.!?]["')\]]{0,2} (?=[^ ])""", line) if not line[m.end() : m.end() + 1].islower()]
    return [line[a:b] for a, b in zip([0, *ends], [*ends, len(line)], strict=True)]


def expected(rows):
    """Text by place in ``rows``, which are in document order."""
    first, found = {}, []
    for place, text in enumerate(rows):
        lines = [(row, part) for row, line in enumerate((text or "").split("\n")) for part in sentences(line)]
        worded = [i for i, (_, part) in enumerate(lines) if part.strip(" \t\n\v\f\r")]
        gone = set()
        for at in range(max(len(worded) - 2, min(len(worded), 1))):
            window = worded[at : at + 3]
            if first.setdefault(tuple(lines[i][1].rstrip(" ") for i in window), (place, at)) != (place, at):
                gone.update(range(window[0], window[-1] + 1))
        kept = {}
        for i, (row, part) in enumerate(lines):
            if i not in gone:
                kept[row] = kept.get(row, "") + part
        found.append("\n".join(kept.values()) if gone else text)
    return found


def test_stored_documents(documents):
    rows = documents.orderBy("doc_id").collect()
    found = without_repeated_lines(documents, removed="gone_lines").orderBy("doc_id").collect()
    assert [r.text for r in found] == expected([r.text for r in rows])
    assert any(r.gone_lines for r in found)


def test_made_up_lines(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny", "a\nb", "q\nq\nq\nq\nq", "b\nc\nd", None, "", "a\nb\nc\nd\na\nb\nc"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in without_repeated_lines(table).orderBy("doc_id").collect()]
    assert found == expected(texts)
    assert found[:5] == ["a\nb\nc\nd", "x\ny", "a\nb", "q", ""]


def test_passages_in_one_or_two_lines(spark):
    passage = "The river rose by night. Nobody in the town had seen it coming! \"Move the boats.\" They did."
    texts = [
        f"One begins here.\n{passage}\nOne ends here.",
        f"Two begins here. {passage} Two ends\nhere.",
        "Only one line",
        "Only one line",
        "Two lines.\nNo more",
        "Two lines. No more",
        "By J. R. R. Stone, e.g. one",
        "Also J. R. R. Stone, e.g. two",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in without_repeated_lines(table).orderBy("doc_id").collect()]
    assert found == expected(texts)
    assert found == [texts[0], "Two begins here. Two ends\nhere.", texts[2], "", texts[4], "", *texts[6:]]


def test_sentences_without_blanks_between_them(spark):
    texts = ["\u5927\u3002\u4e2d\u3002\u5c0f\u3002\u5c71\u3002", "\u6c34\u3002\n\u5927\u3002\u4e2d\u3002\u5c0f\u3002\n\u706b\u3002"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in without_repeated_lines(table).orderBy("doc_id").collect()]
    assert found == [texts[0], "\u6c34\u3002\n\u706b\u3002"]


def test_odd_rows(odd_documents, no_documents):
    found = without_repeated_lines(odd_documents)
    assert found.columns == odd_documents.columns
    rows = found.collect()
    assert len(rows) == 11
    repeated = [r.text for r in rows if r.doc_id == 5]
    assert repeated.count("other text under a repeated id") == 1
    assert len(set(repeated)) == 2 and min(map(len, repeated)) > 0
    assert without_repeated_lines(no_documents).count() == 0


def test_a_very_common_passage_is_split_among_tasks(spark, small_splits):
    text = "concat('first line\\nsecond line\\nthird line\\nown ', id, '\\nmore ', id)"
    documents = spark.range(4000, numPartitions=8).selectExpr("id AS doc_id", f"{text} AS text")
    assert "skew=true" in executed_plan(repeated_lines(documents))
