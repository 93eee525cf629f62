"""Queries that run each operator with its production parameters on the tables in a data directory.

The operators return full texts and token ids; these queries report digests of them instead.
"""

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemeter.llm import (
    chat_format,
    collocations,
    decontamination,
    embedding_dedup,
    embedding_recall,
    lexical_search,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    token_files,
)
from linemeter.storage.workspace import new_run_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LIMIT = 4096
FILE_END_ID = 2
PACKING_END_ID = 1
PAD_ID = 0
SEQUENCE_LENGTH = 2048
MIN_COSINE = 0.93
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_WINDOW = 13
MIN_QUALITY = 0.3
MIN_LINE_DOCUMENTS = 10
MAX_PHRASE_WORDS = 4
MIN_PHRASE_COUNT = 30
PHRASES_PER_LANGUAGE = 2000
RESULTS_PER_QUERY = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% split whose labels are held out for evaluation."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 5).eqNullSafe(0)


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents that are labelled high quality and not held out."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where((F.col("quality") == 1) & ~is_held_out(F.col("doc_id"))).select(
        "doc_id"
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, split into questions and answers."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents with the corpus's source mixture and checksum each piece's token ids."""
    tokenizer = tokenizer_path(ENCODING_TOKENIZER)
    pieces = packing.pack_documents(
        documents, tokenizer, PACKING_END_ID, SEQUENCE_LENGTH
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and their cluster."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def embedding_link_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure near-duplicate link recall on the vectors whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    duplicates = embedding_near_duplicates(spark, data_dir)
    return embedding_recall.recall(
        embedding_recall.compare_links(embeddings, duplicates, MIN_COSINE)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    documents = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read it back, and summarise each document."""
    documents = read_table(spark, data_dir, "documents")
    path = new_run_folder(spark, "tokens")
    token_files.write_token_files(
        documents, path, tokenizer_path(ENCODING_TOKENIZER), FILE_END_ID
    )
    stored = token_files.read_documents(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    return simhash.near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = substring_dedup.remove_repeats(documents, REPEAT_WINDOW)
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", text_digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(documents, load_benchmark_items(spark, data_dir))
    return decontamination.build_contamination_report(documents, leaks)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for base rules, and spans for all rules.

    A base rule's span covers its whole match, so an assignment's span starts at the variable name.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    base_rules = [replace(rule, whole_match=True) for rule in secret_scan.BASE_RULES]
    base_kinds = [rule.kind for rule in base_rules]
    return secret_scan.scan(documents, [*base_rules, *secret_scan.FORMAT_RULES]).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training example from each participant's perspective."""
    return chat_format.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using only positive labels."""
    trusted_ids = load_trusted_ids(spark, data_dir)
    features = quality.extract_features(
        read_table(spark, data_dir, "documents"), trusted_ids
    )
    model = quality.train_quality_model(features, trusted_ids)
    return quality.score_documents(features, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        F.lit(model.prior).alias("class_prior"),
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position when windows are packed with the corpus's source mix."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's shared boilerplate lines and hash the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = line_dedup.remove_common_lines(documents, MIN_LINE_DOCUMENTS)
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language, ranked by association strength."""
    documents = read_table(spark, data_dir, "documents")
    counts = collocations.count_phrases(documents, MAX_PHRASE_WORDS, MIN_PHRASE_COUNT)
    return collocations.rank_collocations(counts, PHRASES_PER_LANGUAGE)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked documents for each benchmark item."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(
        index, read_table(spark, data_dir, "benchmark"), RESULTS_PER_QUERY
    )
