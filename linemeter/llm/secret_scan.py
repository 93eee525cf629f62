"""Detect and redact credentials using a trigram inverted index, in pure Spark SQL.

Each rule's pattern is compiled into a Boolean trigram query. Posting lists are stored as bitmaps
over blocks of 64 ids, so even the most frequent trigram is distributed across all tasks, and a
query costs a few bitwise operations per block. A rule's regex then runs only on its candidate
documents; a rule with no required trigram runs on every document.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.llm import trigram_query
from linemeter.llm.corpus import select_texts, sanitize_text
from linemeter.llm.expressions import let, prefix_scan, running_sum
from linemeter.storage.workspace import write_scratch_table

_SPANS_SCHEMA = "array<struct<start: long, rule: int, end: long, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. The regex must behave the same in Python and Java.

    Matches are leftmost and non-overlapping. The secret is capture group ``group``, which must end
    the match, and is ignored if shorter than ``min_length``. The reported span covers only the
    secret, as needed for masking, or the full match (e.g. name and value) with ``whole_match``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def __post_init__(self):
        if trigram_query.min_match_length(self.pattern) == 0:
            raise ValueError(f"the pattern of {self.kind} can match an empty text")

    @property
    def query(self) -> trigram_query.Query:
        """The trigram query a text must satisfy for the pattern to match."""
        return trigram_query.derive_query(self.pattern)


# Values assigned to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, min_length=3),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def build_index(
    documents: DataFrame,
    trigrams: Collection[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an inverted index with columns ``trigram``, ``block`` and ``docs``.

    Bit i of the ``docs`` bitmap is set if document ``64 * block + i`` contains the trigram.
    Trigrams are taken from the lowercased UTF-8 bytes. A full index can be persisted and reused
    with any rules; one restricted to ``trigrams`` is much smaller.
    """
    content = F.lower("text").cast("binary").alias("content")
    texts_df = select_texts(documents, id_col, text_col).where(
        F.col("doc_id").isNotNull()
    )
    doc_bit = F.expr("shiftleft(1L, int(doc_id & 63))").alias("bit")
    texts_df = texts_df.select(
        F.shiftright("doc_id", 6).alias("block"), doc_bit, content
    )
    positions = F.sequence(
        F.lit(1), F.greatest(F.octet_length("content") - 2, F.lit(1))
    )
    trigrams_df = texts_df.select("*", F.explode(positions).alias("place")).select(
        F.substring("content", F.col("place"), 3).cast("string").alias("trigram"),
        "block",
        "bit",
    )
    if trigrams is not None:
        trigrams_df = trigrams_df.where(F.col("trigram").isin(sorted(trigrams)))
    return trigrams_df.groupBy("trigram", "block").agg(F.bit_or("bit").alias("docs"))


def find_candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each candidate ``doc_id`` and the indices of the ``rules`` whose query it matches."""
    queries = {
        i: r.query for i, r in enumerate(rules) if r.query != trigram_query.MATCH_ALL
    }
    query_trigrams = sorted(_collect_trigrams(rules))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias(
        "postings"
    )
    blocks_df = (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )

    def get_bitmap(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("postings", F.lit(trigram)), F.lit(0))

    def evaluate_query(query: trigram_query.Query) -> Column:
        return trigram_query.evaluate(
            query, get_bitmap, lambda a, b: a.bitwiseAND(b), lambda a, b: a.bitwiseOR(b)
        )

    bitmaps = F.array(
        *(F.struct(F.lit(i), evaluate_query(query)) for i, query in queries.items())
    )
    bitmaps = bitmaps.cast("array<struct<rule: int, docs: long>>").alias("matching")
    bit_position = F.explode(F.sequence(F.lit(0), F.lit(63)))
    slots_df = blocks_df.select("block", bitmaps).withColumn("slot", bit_position)
    matched = F.filter(
        "matching", lambda match: F.bit_get(match["docs"], F.col("slot")) == 1
    )
    doc_id = F.shiftleft("block", 6) + F.col("slot")
    return slots_df.select(
        doc_id.alias("doc_id"), matched["rule"].alias("rules")
    ).where(F.size("rules") > 0)


def scan(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column to the documents, replacing any existing column of that name.

    Each secret has a ``kind``, the index of its ``rule``, and ``start`` and ``end`` offsets in code
    points. Secrets are sorted by start and rule, and spans from different rules may overlap.
    ``index`` may be a persisted ``build_index`` result for these documents; otherwise one is built
    for these rules.

    All rows are preserved. Null or empty texts have no secrets. Rows with a null id are not indexed
    and are checked against every rule, and rows with duplicate ids are scanned independently. Texts
    are never truncated, other columns pass through, and empty input yields empty output.
    """
    if index is None:
        index = build_index(documents, _collect_trigrams(rules), id_col, text_col)
    candidates_df = write_scratch_table(find_candidates(index, rules), "candidates")
    rows_df = documents.select(
        F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id")
    )

    def apply_rule(text: Column, rule_index: int, rule: SecretRule) -> Column:
        has_match = F.regexp_like(text, F.lit(rule.pattern))
        if rule.query != trigram_query.MATCH_ALL:
            is_candidate = F.array_contains("rules", rule_index).eqNullSafe(True)
            has_match = (is_candidate | F.col("doc_id").isNull()) & has_match
        return F.when(has_match, _find_match_spans(text, rule, rule_index)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    def find_secrets(text: Column) -> Column:
        rule_spans = (
            apply_rule(text, rule_index, rule) for rule_index, rule in enumerate(rules)
        )
        return F.array_sort(F.concat(F.array().cast(_SPANS_SCHEMA), *rule_spans))

    scanned_df = rows_df.join(candidates_df, "doc_id", "left").select(
        "row", let(sanitize_text(f"row.`{text_col}`"), find_secrets).alias("found")
    )
    other_cols = (
        F.col("row")[c].alias(c) for c in documents.columns if c.lower() != "secrets"
    )
    return scanned_df.select(*other_cols, F.col("found").alias("secrets"))


def redacted(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping secrets with ``mask``; text without secrets is unchanged."""

    def mask_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), chunk), "UTF-32")

        def build_masked_segment(secret: Column, i: Column) -> Column:
            prev_end = F.when(i > 0, max_ends[i - 1]).otherwise(0)
            starts_run = (i == 0) | (secret["start"] >= prev_end)
            return F.when(
                starts_run, F.concat(slice_text(prev_end, secret["start"]), F.lit(mask))
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(utf32) / 4)
        return F.concat(
            F.array_join(F.transform(secrets, build_masked_segment), ""), suffix
        )

    # UTF-32 is fixed-width, so a code point offset can be located without scanning from the start.
    masked_text = let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32: let(
            prefix_scan(secrets["end"], F.greatest),
            lambda ends: mask_spans(utf32, ends),
        ),
    )
    return F.when(F.size(secrets) > 0, masked_text).otherwise(text)


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's spans, computing end offsets as a running sum of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def get_span_length(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return F.when(F.length(secret) >= rule.min_length, F.length(span_text))

    def build_span(length: Column, end: Column) -> Column:
        return F.struct(
            (end - length).alias("start"),
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        end_deltas = F.zip_with(
            matches, gaps, lambda match, gap: F.length(match) + F.length(gap)
        )
        lengths = F.zip_with(
            matches, F.regexp_extract_all(text, pattern, rule.group), get_span_length
        )
        return F.zip_with(lengths, running_sum(end_deltas), build_span)

    spans = let(F.regexp_extract_all(text, pattern, 0), locate_matches)
    return F.filter(spans, lambda span: span["start"].isNotNull())


def _collect_trigrams(rules: Sequence[SecretRule]) -> set[str]:
    return set().union(*(trigram_query.trigrams_of(rule.query) for rule in rules))
