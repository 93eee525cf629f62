"""Test the edit-distance join against brute force. All keys, valid or corrupted, are synthetic."""

import random

import pytest

from linemeter.operators import similarity
from linemeter.operators.similarity import edit_distance_join
from linemeter.plans.mistyped import propose_key_corrections
from tests.datasets import make_table_df, make_message
from tests.support import assert_rows_equal, get_physical_plan

ALPHABET = b"ab\x00\xc3\xff"


def edit_distance(left: bytes, right: bytes) -> int:
    row = list(range(len(right) + 1))
    for i, left_byte in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_byte in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_byte != right_byte),
                )
            )
    return row[-1]


def corrupt_key(key: bytes, rng: random.Random) -> bytes:
    for _ in range(rng.randrange(5)):
        pos = rng.randint(0, len(key))
        inserted = bytes(rng.choices(ALPHABET, k=rng.randrange(2)))
        key = key[:pos] + inserted + key[pos + rng.randrange(2) :]
    return key


def values(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "value binary")


@pytest.mark.parametrize("edits, segments", [(1, 16), (2, 16), (2, 3), (3, 5)])
def test_join_finds_all_matches_regardless_of_edit_position(spark, edits, segments):
    rng = random.Random(edits)
    known_keys = [
        bytes(rng.choices(ALPHABET, k=size)) for size in [*range(20), 33, 40] * 3
    ]
    query_keys = [corrupt_key(key, rng) for key in known_keys * 5]
    candidates = (
        (q, k)
        for q in set(query_keys)
        for k in set(known_keys)
        if abs(len(q) - len(k)) <= edits
    )
    expected = [
        (*pair, distance)
        for pair in candidates
        if (distance := edit_distance(*pair)) <= edits
    ]
    input_dfs = values(spark, [*query_keys, None]), values(spark, [*known_keys, None])
    assert_rows_equal(edit_distance_join(*input_dfs, edits, segments), expected)


def test_same_format_keys_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    candidate_dfs = []
    original_pair_up = similarity.pair_up
    monkeypatch.setattr(
        similarity,
        "pair_up",
        lambda *args: candidate_dfs.append(original_pair_up(*args)) or candidate_dfs[0],
    )
    known_keys = [b"C%010d" % rng.randrange(10**10) for _ in range(5000)]
    query_df = values(spark, [key.lower() for key in known_keys[:200]])
    assert edit_distance_join(query_df, values(spark, known_keys), 2).count() >= 200
    assert candidate_dfs[0].select("sought", "known").distinct().count() < 220
    assert "Broadcast" not in get_physical_plan(candidate_dfs[0])


def test_key_corrections_match_hand_computed_results(spark):
    long_key = "".join(map(str, range(3000)))
    subscribers = [
        (key, *[None] * 6) for key in ("C100", "C100", "C101", "C555", "Žo", long_key)
    ]
    keys = [b"c555", b"c555", b"C10", b"C100 ", b"5C55", b"C100", None, b"", b"\xc5o"]
    keys.append(long_key[1:-1].encode())
    messages = [make_message("", n)._replace(msg_key=key) for n, key in enumerate(keys)]
    topics = [make_table_df(spark, messages[:1]), make_table_df(spark, messages[1:])]
    assert_rows_equal(
        propose_key_corrections(
            topics, make_table_df(spark, subscribers, "subscribers")
        ),
        [
            ("63353535", 2, 1, 1, "C555"),
            ("433130", 1, 1, 2, None),
            ("4331303020", 1, 1, 1, "C100"),
            ("35433535", 1, 2, 1, "C555"),
            ("", 1, None, 0, None),
            ("C56F", 1, 1, 1, "Žo"),
            (keys[-1].hex(), 1, 2, 1, long_key),
        ],
    )
