"""BM25 ranked search with term-at-a-time scoring and accumulator pruning.

The index is partitioned by document: each block of text is a shard with its own postings, so text
is never shuffled and frequent terms cause no skew. Term weights use corpus-wide statistics, which
makes scores comparable across shards. Each task keeps a running top-k per query and uses the k-th
score to prune the next shard's accumulators from the first term on. Only the per-task top-k results
are merged. Scores are integers, so they do not depend on summation order.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.llm import arrays, planes, tasks
from linemeter.llm.corpus import select_texts
from linemeter.llm.selection import top_n_per_group, build_batch_filters
from linemeter.llm.words import Words, translate_ascii
from linemeter.storage.parquet import empty_frame
from linemeter.storage.workspace import write_scratch_table

SHARD_BYTES = 8 << 20
# BM25 parameters in fixed point: the standard k1 = 1.2 in tenths, and b = 0.25 in hundredths.
K1_TENTHS, B_PERCENT = 12, 25

# Every non-alphanumeric ASCII character is a term separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SHARD_SCHEMA = (
    "n_documents long, n_terms long, doc_ids array<long>, lengths array<long>, "
    "terms array<string>, dfs array<int>, rows array<binary>, tfs array<binary>"
)
_HIT_SCHEMA = "query long, item_id long, doc_id long, score long"
_RAREST_FIRST_ORDER = [("query", "ascending"), ("df", "ascending")]
_BEST_FIRST_ORDER = [
    ("query", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


class Postings(NamedTuple):
    """A query term's posting list in ascending row order. Each document gains weight times impact."""

    rows: np.ndarray
    impacts: np.ndarray
    weight: int
    bound: int


def build_index(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build an inverted index with one row per shard. The union of two indexes is a valid index.

    Terms are runs of digits, lowercased ASCII letters and non-ASCII characters. Every row with at
    least one term counts as a document, even if its id is null or duplicated; null and empty texts
    do not. Texts are never truncated, other columns are ignored, and empty input produces an empty
    index.
    """
    texts_df = select_texts(documents, id_col, text_col)
    return write_scratch_table(
        tasks.map_batches(texts_df, _build_shard_index, _SHARD_SCHEMA, SHARD_BYTES),
        "search-index",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    top: int = 20,
    id_col: str = "item_id",
    text_col: str = "text",
    bytes_per_scan: int = 1 << 20,
) -> DataFrame:
    """Return each query's ``top`` documents as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Only positive scores are returned, so a null or empty query has no rows. Ties are broken by
    ``doc_id``, nulls last. Repeated query terms count once per occurrence, and each row of
    ``queries`` is evaluated independently, regardless of its id. Queries are never truncated. They
    are broadcast in batches of about ``bytes_per_scan`` bytes of text, with one index scan per batch.
    """
    if top < 1:
        raise ValueError("top must be positive")
    spark = index.sparkSession
    parsed_df = tasks.map_batches(
        select_texts(queries, id_col, text_col),
        _parse_queries,
        "item_id long, size long, terms array<string>",
    )
    parsed_df = write_scratch_table(
        parsed_df.withColumn("query", F.monotonically_increasing_id()), "queries"
    )
    sums = (F.zeroifnull(F.sum(name)) for name in ("n_documents", "n_terms"))
    n_documents, n_terms = index.agg(*sums).first()
    weights_df = write_scratch_table(
        _weight_query_terms(parsed_df, index, n_documents), "query-terms"
    )
    hit_dfs = []
    for batch_filter in build_batch_filters(
        parsed_df, "query", F.col("size"), bytes_per_scan
    ):
        terms = weights_df.where(batch_filter).toArrow().sort_by(_RAREST_FIRST_ORDER)
        broadcast_terms = spark.sparkContext.broadcast(terms)
        search_fn = partial(_search_shards, broadcast_terms, n_documents, n_terms, top)
        hit_dfs.append(
            write_scratch_table(
                tasks.map_partitions(index, search_fn, _HIT_SCHEMA), "hits"
            )
        )
        broadcast_terms.unpersist()
    hits_df = reduce(DataFrame.unionByName, hit_dfs, empty_frame(spark, _HIT_SCHEMA))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    top_hits_df = top_n_per_group(hits_df, "query", order, top, "doc_id")
    return top_hits_df.select("item_id", "rank", "doc_id", "score")


def accumulate_scores(
    terms: Sequence[Postings], shard_size: int, top: int, min_score: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate rows and their exact scores, including the ``top`` documents and all ties.

    A term creates new accumulators only while the remaining terms' upper bounds could lift an unseen
    document to the ``top``-th partial score. Later terms only update candidates that can still reach
    it. Documents scoring below ``min_score`` are pruned, even if they would be in the ``top``.
    """
    scores = np.zeros(shard_size, np.int64)
    candidates = np.empty(0, np.int64)
    remaining_bound = sum(term.bound for term in terms)
    threshold = min_score
    for rows, impacts, weight, bound in terms:
        if remaining_bound >= threshold:
            scores[rows] += weight * impacts
            candidates = scores.nonzero()[0]
        elif len(candidates):
            positions = np.minimum(rows.searchsorted(candidates), len(rows) - 1)
            scores[candidates] += (
                weight * impacts[positions] * (rows[positions] == candidates)
            )
        else:
            break
        remaining_bound = remaining_bound - bound
        partial_scores = scores[candidates]
        if len(candidates) >= top:
            threshold = max(threshold, np.partition(partial_scores, -top)[-top])
        candidates = candidates[partial_scores + remaining_bound >= threshold]
    return candidates, scores[candidates]


def _tokenize(strings: pa.StringArray) -> Words:
    return Words.split(translate_ascii(strings, _NORMALIZATION_TABLE))


def _parse_queries(batch: pa.RecordBatch) -> tasks.Columns:
    terms = _tokenize(batch["text"])
    return {
        "item_id": batch["doc_id"],
        "size": pc.binary_length(batch["text"]),
        "terms": arrays.to_list(terms.values, terms.bounds),
    }


def _build_shard_index(batch: pa.RecordBatch) -> tasks.Columns:
    """Build the index for one shard. Documents are sorted by id so that row order breaks ties."""
    batch = batch.sort_by("doc_id")
    terms = _tokenize(batch["text"])
    encoded = terms.values.dictionary_encode()
    occurrences = encoded.indices.to_numpy().astype(np.int64) << 32 | arrays.owners(
        terms.bounds
    )
    postings, tfs = np.unique(occurrences, return_counts=True)
    return {
        "n_documents": [np.count_nonzero(terms.counts)],
        "n_terms": [len(occurrences)],
        "doc_ids": arrays.to_list(batch["doc_id"], [0, batch.num_rows]),
        "lengths": [terms.counts],
        "terms": arrays.to_list(encoded.dictionary, [0, len(encoded.dictionary)]),
        "dfs": [np.bincount(postings >> 32).astype(np.int32)],
        "rows": [planes.compress(postings & 0xFFFFFFFF)],
        "tfs": [planes.compress(tfs)],
    }


def _weight_query_terms(
    parsed_df: DataFrame, index: DataFrame, n_documents: int
) -> DataFrame:
    """Return the document frequency ``df`` and ``weight`` (IDF times count) of each scoring query term."""
    query_terms_df = parsed_df.select(
        "query", "item_id", F.explode("terms").alias("term")
    )
    shard_terms_df = index.select(F.inline(F.arrays_zip("terms", "dfs"))).toDF(
        "term", "df"
    )
    vocabulary_df = write_scratch_table(
        query_terms_df.select("term").distinct(), "query-vocabulary"
    )
    matched_terms_df = shard_terms_df.join(vocabulary_df, "term", "left_semi")
    doc_freq_df = matched_terms_df.groupBy("term").agg(F.sum("df").alias("df"))
    idf = F.floor(1000 * F.log(F.lit(2 * n_documents + 2) / (2 * F.col("df") + 1)))
    term_counts_df = (
        query_terms_df.groupBy("query", "item_id", "term")
        .count()
        .join(doc_freq_df, "term")
    )
    return (
        term_counts_df.withColumn("weight", idf * F.col("count"))
        .drop("count")
        .where("weight > 0")
    )


def _search_shards(
    shared: Broadcast,
    n_documents: int,
    n_terms: int,
    top: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    top_hits, min_scores = None, {}
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        term_indices = pc.index_in(shared.value["term"], shard["terms"].values)
        query_terms = shared.value.append_column("slot", term_indices).filter(
            term_indices.is_valid()
        )
        if query_terms.num_rows:
            hits = pa.table(
                _search_shard(shard, query_terms, n_documents, n_terms, top, min_scores)
            )
            top_hits, min_scores = _select_top_hits(
                pa.concat_tables([top_hits, hits]) if top_hits else hits, top
            )
    if top_hits:
        yield {
            name: arrays.to_contiguous(top_hits[name]) for name in top_hits.column_names
        }


def _select_top_hits(hits: pa.Table, top: int) -> tuple[pa.Table, dict[int, int]]:
    """Return each query's ``top`` hits, and the cutoff score of queries that have that many."""
    ranked = hits.sort_by(_BEST_FIRST_ORDER)
    query_ids, scores = (ranked[name].to_numpy() for name in ("query", "score"))
    ranks = np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) + 1
    return ranked.filter(ranks <= top), dict(
        zip(query_ids[ranks == top], scores[ranks == top])
    )


def _search_shard(
    shard: pa.StructScalar,
    query_terms: pa.Table,
    n_documents: int,
    n_terms: int,
    top: int,
    min_scores: dict[int, int],
) -> tasks.Columns:
    offsets = arrays.sizes_to_bounds(shard["dfs"].values.to_numpy())
    rows, tfs = (
        planes.decompress(shard[name].as_py(), offsets[-1]).astype(np.int64)
        for name in ("rows", "tfs")
    )
    # Use Python integers, since the product would overflow for a long document in a large corpus.
    relative_lengths = [
        B_PERCENT * n * n_documents // n_terms for n in shard["lengths"].as_py()
    ]
    length_norms = K1_TENTHS * (100 - B_PERCENT + np.array(relative_lengths))
    impacts = 10**9 * tfs // (1000 * tfs + length_norms[rows])
    term_indices = query_terms["slot"].to_numpy()
    weights = query_terms["weight"].to_numpy()
    upper_bounds = weights * np.maximum.reduceat(impacts, offsets[:-1])[term_indices]
    term_entries = np.column_stack(
        [offsets[term_indices], offsets[term_indices + 1], weights, upper_bounds]
    )

    query_ids = query_terms["query"].to_numpy()
    starts, hits = arrays.run_starts(query_ids), []
    for start, query_entries in zip(starts, np.split(term_entries, starts[1:])):
        terms = [
            Postings(rows[lo:hi], impacts[lo:hi], *stats)
            for lo, hi, *stats in query_entries.tolist()
        ]
        doc_rows, scores = accumulate_scores(
            terms, len(length_norms), top, min_scores.get(query_ids[start], 0)
        )
        top_idx = np.argsort(-scores, kind="stable")[:top]
        hits.append((np.full(len(top_idx), start), doc_rows[top_idx], scores[top_idx]))
    query_rows, doc_rows, scores = map(np.concatenate, zip(*hits))
    return {
        **{
            name: arrays.to_contiguous(query_terms[name].take(query_rows))
            for name in ("query", "item_id")
        },
        "doc_id": shard["doc_ids"].values.take(doc_rows),
        "score": scores,
    }
