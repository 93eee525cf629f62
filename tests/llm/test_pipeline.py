"""Tests for the pipeline on a corpus with known bad records. The junk text and credential are synthetic."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linemeter.llm.__main__ import main
from linemeter.llm.queries import ENCODING_TOKENIZER
from tests.llm.support import (
    make_documents_df,
    generate_junk_text,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows_equal, to_sorted_rows

BENCHMARK_ITEM = generate_prose(900, 40)
CLEAN_ROWS = [(n, generate_prose(n, 100 + 3 * (n % 200))) for n in range(1000, 1400)]
JUNK_ROWS = [(n, generate_junk_text(n)) for n in range(2000, 2060)]
DUPLICATE_ROWS = [
    (3000, CLEAN_ROWS[7][1]),
    (3001, CLEAN_ROWS[199][1].replace("the", "The", 3) + " end"),
]
CONTAMINATED_ROW = (
    4000,
    f"{generate_prose(901, 150)} {BENCHMARK_ITEM} {generate_prose(902, 100)}",
)
SECRET_ROW = (
    5000,
    f"{generate_prose(903, 200)} password=madeup123 {generate_prose(904, 200)}",
)
ALL_ROWS = [*CLEAN_ROWS, *JUNK_ROWS, *DUPLICATE_ROWS, CONTAMINATED_ROW, SECRET_ROW]


def table(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def assert_packed(sequences_df, rows):
    """Assert that only the last sequence is padded and every document token is packed exactly once."""
    packed_tokens = Counter()
    *full_sequences, last = sequences = sequences_df.orderBy("sequence_id").collect()
    assert (
        {row["n_tokens"] for row in full_sequences}
        == {2048}
        == {len(row["input_ids"]) for row in sequences}
    )
    assert set(last["input_ids"][last["n_tokens"] :]) == {0}
    for row in sequences:
        spans = pairwise([*row["offsets"], row["n_tokens"]])
        for doc_id, doc_start, (span_start, span_end) in zip(
            row["doc_ids"], row["starts"], spans
        ):
            ids = row["input_ids"][span_start:span_end]
            packed_tokens.update(
                (doc_id, *entry) for entry in enumerate(ids, doc_start)
            )
    encoded = [
        (doc_id, encode_with_reference_tokenizer(ENCODING_TOKENIZER, text) + [1])
        for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (n, *entry) for n, ids in encoded for entry in enumerate(ids)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1) for n, _ in CLEAN_ROWS[::2]] + [(2000, 0), (1001, None), (None, 1)]
    tables = {
        "documents": table(spark, ALL_ROWS),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_by_quality, JUNK_ROWS),
        (corpus_pipeline.drop_near_duplicates, DUPLICATE_ROWS),
        (corpus_pipeline.drop_contaminated, [CONTAMINATED_ROW]),
    ],
)
def test_each_filter_drops_only_its_target_rows(spark, folder, stage, dropped):
    filtered_df = stage(spark, table(spark, ALL_ROWS), folder)
    assert_rows_equal(
        filtered_df,
        to_sorted_rows(table(spark, [row for row in ALL_ROWS if row not in dropped])),
    )


def test_redacts_secrets(spark, folder):
    redacted_row = (5000, SECRET_ROW[1].replace("madeup123", "[SECRET]"))
    result_df = corpus_pipeline.redact_secrets(
        spark, table(spark, [*make_edge_case_rows(), SECRET_ROW]), folder
    )
    assert_rows_equal(
        result_df, to_sorted_rows(table(spark, [*make_edge_case_rows(), redacted_row]))
    )


def test_handles_null_ids_and_duplicate_rows(spark, folder):
    rows = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (None, CONTAMINATED_ROW[1]),
        (2, None),
        (3, ""),
    ]
    filtered_df = corpus_pipeline.drop_near_duplicates(
        spark, table(spark, rows), folder
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [(1, "same"), (None, CONTAMINATED_ROW[1]), (2, None)],
    )
    filtered_df = corpus_pipeline.drop_contaminated(spark, table(spark, rows), folder)
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[1] != CONTAMINATED_ROW[1]],
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("place", range(5))
def test_each_stage_handles_empty_and_edge_case_input(spark, folder, rows, place):
    docs_df = table(spark, rows)
    result_df = corpus_pipeline.STAGES[place][1](spark, docs_df, folder)
    assert result_df.isEmpty() == (not rows)
    assert place == 4 or result_df.dtypes == docs_df.dtypes


def test_edge_case_rows_are_packed_and_filtered_by_per_row_score(spark, folder):
    assert_packed(
        corpus_pipeline.pack_windows(
            spark, table(spark, make_edge_case_rows()), folder
        ),
        make_edge_case_rows(),
    )
    extra_clean = [
        (None, generate_prose(77, 200)),
        CLEAN_ROWS[3],
        (2**62, generate_prose(78, 300)),
    ]
    extra_junk = [
        (None, generate_junk_text(1)),
        JUNK_ROWS[2],
        (-5, generate_junk_text(3)),
    ]
    filtered_df = corpus_pipeline.filter_by_quality(
        spark, table(spark, ALL_ROWS + extra_clean + extra_junk), folder
    )
    assert_rows_equal(
        filtered_df,
        to_sorted_rows(
            table(
                spark, [row for row in ALL_ROWS if row not in JUNK_ROWS] + extra_clean
            )
        ),
    )


def test_cli_runs_single_operator(spark, folder, tmp_path):
    main(["benchmark_contamination", f"--data={folder}", f"--output={tmp_path}/out"])
    contaminated_df = spark.read.parquet(f"{tmp_path}/out").where("contaminated")
    assert_rows_equal(contaminated_df.select("doc_id", "item_ids"), [(4000, [1])])


def test_pipeline_packs_only_rows_that_pass_all_stages(spark, folder, tmp_path):
    corpus_pipeline.main([f"--data={folder}", f"--output={tmp_path}/out"])
    expected = [*CLEAN_ROWS, (5000, SECRET_ROW[1].replace("madeup123", "[SECRET]"))]
    assert_packed(spark.read.parquet(f"{tmp_path}/out"), expected)
