"""Small corpora and helpers for testing the text operators. All text is synthetic."""

import random
import re
import string
import struct
from collections.abc import Iterable
from functools import cache

import duckdb
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemeter.llm.queries import tokenizer_path
from tests.support import assert_rows_equal, to_sorted_rows

SYLLABLES = (
    "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou é ñ ß"
).split()

# Texts that break code that confuses bytes with characters or makes assumptions about whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "  leading and trailing \n",
    "it's THEY'RE don't 'quoted' x'll,y",
    "no\u00a0break\u2003em \u00a0 space\u0085next\u2028line \x1c sep",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301 =\u0338 ａ① 你好，世界 😀👍🏽 \x00 nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "▁ a▁b ▁▁ \ue000 x\ue000y\r\n{\r\n  ;\r",
    " " * 70 + "x" + "\n" * 5 + "1234567890 3.14 a1b2",
    "z" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bits block bucket group shard queue node id key row rules score features secrets part "
    "digest tie count start ids lines line lane high position dropped phrase code terms query size"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, mixed with stop words to mimic natural language."""
    rng, words = random.Random(seed), []
    for pos in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.25 else word
        words.append(
            word + ("." if pos % 11 == 0 else "") + ("\n" if pos % 44 == 0 else " ")
        )
    return "".join(words).strip()


def generate_junk_text(seed: int) -> str:
    """Generate one of four kinds of low-quality text: lists, all caps, repetition or symbols."""
    words = generate_prose(seed, 120).split()
    variants = [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 60)]
    return [*variants, "### ".join(words)][seed % 4]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and long texts, duplicate texts and rows, null and extreme ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (40, generate_prose(1, 30_000)),
        (41, generate_prose(2, 60)),
        (42, generate_prose(2, 60)),
    ]
    return [
        *rows,
        rows[-1],
        (None, generate_prose(3, 30)),
        (-5, generate_prose(4, 20)),
        (2**62, generate_prose(5, 25)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) or (id, text, source) rows."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    )
    return with_conflicting_columns(df.repartition(3))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def assert_matches_text_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's result on the documents and benchmark tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows
    assert_rows_equal(actual, to_sorted_rows(expected))


def pack_token_ids(ids: Iterable[int]) -> bytes:
    return b"".join(struct.pack("<I", token_id) for token_id in ids)


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    """Encode the full text with the tokenizer's own library and return the token ids."""
    tokenizer = _library(name)
    if name.endswith(".model"):
        return tokenizer.encode(text or "")
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]], ids: list
) -> list:
    """Return the smallest non-null id in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in list(components[b]):
                components[node] = components[a]
    return [
        min((ids[n] for n in nodes if ids[n] is not None), default=None)
        for nodes in components
    ]


@cache
def _library(name: str):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path)
    return tokenizers.Tokenizer.from_file(path)
