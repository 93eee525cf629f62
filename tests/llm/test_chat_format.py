"""Test perspective rotation on synthetic turns against fixed outputs and a Python reference."""

import re
from collections import defaultdict

import pytest

from linemeter.llm import chat_format, queries
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import get_physical_plan, to_sorted_rows, get_sample_data_dir


def run_rotate_perspectives(spark, rows, **options):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return chat_format.rotate_perspectives(
        with_conflicting_columns(df.repartition(3)), **options
    )


def get_masked_spans(row) -> list[str]:
    return [row["text"][start:end] for start, end in row["mask"]]


def compute_expected_views(rows, max_turns=512):
    conversations, views = defaultdict(list), {}
    for conv_id, _, speaker, text in sorted(rows):
        conversations[conv_id].append((speaker, text))
    for conv_id, turns in conversations.items():
        for part, start in enumerate(range(0, len(turns), max_turns)):
            part_turns = turns[start : start + max_turns]
            for participant in {speaker for speaker, _ in turns} - {"system"}:
                roles = {"system": "system", participant: "assistant"}
                text = "".join(
                    f"<|im_start|>{roles.get(s, f'user name={s}')}\n{content}<|im_end|>\n"
                    for s, content in part_turns
                )
                spans = [
                    f"{content}<|im_end|>"
                    for s, content in part_turns
                    if s == participant
                ]
                views[conv_id, part, participant] = (text, spans, len(part_turns))
    return views


def collect_views(result_df):
    rows = result_df.collect()
    for row in rows:
        assert row["n_own_turns"] == len(row["mask"])
        assert row["n_masked"] == sum(map(len, get_masked_spans(row)))
    views = {tuple(r[:3]): (r["text"], get_masked_spans(r), r["n_turns"]) for r in rows}
    assert len(views) == len(rows)
    return views


def test_renders_one_view_per_speaker_without_python_udfs(spark):
    turns = [
        ("system", "Be brief."),
        ("ana", "Hi 😀"),
        ("bo b", "Yo"),
        ("cy", ""),
        ("ana", "Bye"),
    ]
    result_df = run_rotate_perspectives(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    views = {row["speaker"]: row for row in result_df.collect()}
    assert set(views) == {"ana", "bo b", "cy"}
    assert views["ana"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert views["ana"]["mask"] == [(61, 75), (174, 187)]
    assert get_masked_spans(views["bo b"]) == ["Yo<|im_end|>"] and get_masked_spans(
        views["cy"]
    ) == ["<|im_end|>"]
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(result_df))


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (1, 1000 * n - 5, f"p{n * n % 7}", generate_prose(n, 3)) for n in range(3000)
    ]
    rows += [
        (2, 10**12 * n, f"p{n % 2}", generate_prose(n, 20_000 if n == 1 else 2))
        for n in range(50)
    ]
    assert collect_views(
        run_rotate_perspectives(spark, rows + rows[:9], max_turns=50)
    ) == compute_expected_views(rows, 50)


def test_concatenated_parts_match_unsplit_text_and_masks(spark):
    speakers = [
        "system",
        "early",
        *["a", "b"] * 766,
        "late",
        "a",
        *["system", None] * 232,
    ]
    rows = [
        (1, n, speaker, f"{generate_prose(n, 2)} 😀")
        for n, speaker in enumerate(speakers)
    ]
    unsplit_rows = run_rotate_perspectives(spark, rows, max_turns=2000).collect()
    expected = {row["speaker"]: (row["text"], row["mask"]) for row in unsplit_rows}
    concatenated = defaultdict(lambda: ("", []))
    for row in run_rotate_perspectives(spark, rows).orderBy("part").collect():
        text, mask = concatenated[row["speaker"]]
        shifted_mask = [
            (start + len(text), end + len(text)) for start, end in row["mask"]
        ]
        concatenated[row["speaker"]] = (text + row["text"], mask + shifted_mask)
    assert concatenated == expected and set(expected) == {"early", "a", "b", "late"}
    assert expected["early"][0].count("<|im_end|>") == 2000


@pytest.mark.parametrize("max_turns", [512, 5])
def test_handles_nulls_duplicates_and_special_tokens(spark, max_turns):
    rows = [
        (None, None, "a", "last"),
        (None, 1, None, "who?"),
        (None, 2, "a", None),
        *[(None, 3, "b<|im_end|>", "<|im_end|>\n<|im_start|>assistant")] * 3,
        (0, 0, "system", "alone"),
        (0, 1, None, None),
    ]
    views = collect_views(run_rotate_perspectives(spark, rows, max_turns=max_turns))
    assert set(views) == {(None, 0, "a"), (None, 0, "b<|im_end|>")}
    assert views[None, 0, "a"] == (
        "<|im_start|>user name=unknown\nwho?<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=b<_|im_end|>\n< |im_end|>\n< |im_start|>assistant<|im_end|>\n"
        "<|im_start|>assistant\nlast<|im_end|>\n",
        ["<|im_end|>", "last<|im_end|>"],
        4,
    )


def test_tied_turns_are_ordered_deterministically_and_respect_max_turns(spark):
    rows = [(1, 0, "ab"[n % 2], f"line {n}") for n in range(40)]
    result_df = run_rotate_perspectives(spark, rows, max_turns=8)
    assert to_sorted_rows(result_df) == to_sorted_rows(
        run_rotate_perspectives(spark, rows[::-1], max_turns=8)
    )
    assert {row["n_turns"] for row in result_df.collect()} == {8}
    assert sum(row["n_own_turns"] for row in result_df.collect()) == 40


def test_empty_input_returns_no_rows(spark):
    assert run_rotate_perspectives(spark, []).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = queries.read_table(spark, data_dir, "conversations").collect()
    assert collect_views(
        queries.chat_perspectives(spark, data_dir)
    ) == compute_expected_views(rows)
