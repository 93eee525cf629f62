"""Tests for common-line removal against brute-force and SQL references. All text here is synthetic."""

import random
import string
from collections import defaultdict

import pytest

from linemeter.llm import queries
from linemeter.llm.line_dedup import remove_common_lines
from linemeter.llm.sql import COMMON_LINES_SQL
from tests.llm.support import (
    ascii_lower,
    assert_matches_text_sql,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, get_sample_data_dir


def brute_force_line_dedup(rows, min_documents, min_length=1):
    def normalize(line):
        return ascii_lower(line.strip(string.whitespace))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(text or "" if doc_id is None else doc_id)
    common_lines = {
        k
        for k, ids in docs_by_line.items()
        if len(k) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i for i, line in enumerate(lines) if normalize(line) in common_lines
        ]
        cleaned_text = "\n".join(
            line for line in lines if normalize(line) not in common_lines
        )
        yield doc_id, len(lines), len(dropped_indices), dropped_indices, cleaned_text


def test_removes_lines_at_min_documents_threshold(spark):
    rows = [
        (1, "Menu\nown\n\ntwice\ntwice"),
        (2, " MENU\t\r\n\ntwice\n"),
        (3, "menu"),
        (4, "\n"),
    ]
    assert_rows_equal(
        remove_common_lines(make_documents_df(spark, rows), min_documents=3),
        [
            (1, 5, 1, [0], "own\n\ntwice\ntwice"),
            (2, 4, 1, [0], "\ntwice\n"),
            (3, 1, 1, [0], ""),
            (4, 2, 0, [], "\n"),
        ],
    )


@pytest.mark.parametrize("min_documents, min_length", [(1, 1), (2, 0), (10, 2)])
def test_matches_brute_force_on_edge_case_rows(spark, min_documents, min_length):
    rng = random.Random(3)
    lines = ["", " ", "É", "é", "😀", "ab", " AB\x0b", "\u00a0ab", "a b", "\x1cab"]
    lines += map(str, range(30))
    ids = [*range(100, 160), 100, 100, None, None]
    rows = make_edge_case_rows() + [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for i in ids
    ]
    result_df = remove_common_lines(
        make_documents_df(spark, rows), min_documents, min_length
    )
    assert_rows_equal(
        result_df, brute_force_line_dedup(rows, min_documents, min_length)
    )


def test_handles_hot_key_and_very_long_document(spark):
    rows = [(i, f"banner\nbody {i}") for i in range(3000)]
    rows.append((-1, "\n".join(f"Banner\nentry {n}" for n in range(100_000))))
    assert_rows_equal(
        remove_common_lines(make_documents_df(spark, rows)),
        brute_force_line_dedup(rows, 10),
    )


def test_handles_custom_column_names_and_empty_input(spark):
    df = make_documents_df(spark, [(1, "x"), (2, "x\ny")])
    renamed_df = df.selectExpr("doc_id n", "text body", "1 text")
    result_df = remove_common_lines(renamed_df, 2, id_col="n", text_col="body")
    assert_rows_equal(result_df.select("doc_id", "text"), [(1, ""), (2, "y")])
    assert remove_common_lines(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_text_sql(
        queries.common_lines(spark, data_dir), COMMON_LINES_SQL, data_dir
    )
