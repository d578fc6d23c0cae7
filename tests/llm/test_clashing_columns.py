"""Filters that hand documents on keep all their columns, whatever these are called."""

from __future__ import annotations

import pytest

from parcelflow.llm.chosen_path import keep_one_of_each
from parcelflow.llm.line_windows import drop_repeated_lines

NAMES = ["copy_id", "removed_lines", "repeated_id", "all_lines", "row", "class_id"]
LINES = "the first line of it\nthe second line of it\nthe third line of it"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(1, LINES, *NAMES), (2, f"{LINES}\nand one of its own", *NAMES), (3, LINES, *NAMES), (4, None, *NAMES)]
    return spark.createDataFrame(rows, ["doc_id", "text", *NAMES])


def test_repeated_lines_go_and_columns_stay(documents):
    kept = drop_repeated_lines(documents)
    assert kept.columns == [*documents.columns, "n_removed_lines"]
    found = {r.doc_id: r for r in kept.collect()}
    assert {i: r.text for i, r in found.items()} == {1: LINES, 2: "and one of its own", 3: "", 4: None}
    assert all(list(r)[2:-1] == NAMES for r in found.values())


def test_copies_go_and_columns_stay(documents):
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
