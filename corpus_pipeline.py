"""Transform raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve their input
columns, and ``run`` materializes each result before the next stage reads it.

Every stage processes text without truncation, treats null text as empty, preserves nulls in other
columns, and accepts an empty table. Filtering is keyed on ``doc_id``: rows that share an id get the
same filter decision, and a row with a null id is keyed by a hash of its text.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemeter.llm import (
    decontamination,
    packing,
    quality,
    queries,
    secret_scan,
    simhash,
)
from linemeter.storage.workspace import write_scratch_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold.

    Identical texts get the same decision, and null or empty texts are scored as having no words.
    If there are no trusted documents, nothing is dropped.
    """
    trusted_ids = queries.load_trusted_ids(spark, sf_dir)
    features = quality.extract_features(_select_keyed_texts(docs), trusted_ids)
    scores = quality.score_documents(
        features, quality.train_quality_model(features, trusted_ids)
    )
    return _exclude_rejected(docs, scores.where(F.col("score") < queries.MIN_QUALITY))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    All null, empty and blank texts form one cluster. Rows that share an id are deduplicated to one.
    """
    clusters = simhash.near_duplicates(
        _select_keyed_texts(docs), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    key_stats = clusters.groupBy(F.col("doc_id").alias("key")).agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"),
        F.count("*").alias("n"),
    )
    # Join only the dropped or repeated ids: if they can be broadcast, the texts need no shuffle.
    flagged_keys = write_scratch_table(
        key_stats.where("NOT kept OR n > 1"), "dropped-or-repeated"
    )
    unique = _select_keyed_rows(docs).join(flagged_keys, "key", "left_anti")
    repeated = _select_keyed_rows(docs).join(
        flagged_keys.where("kept"), "key", "left_semi"
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("row.text"))
    deduplicated = (
        repeated.withColumn("place", row_num).where(F.col("place") == 1).drop("place")
    )
    return unique.unionByName(deduplicated).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item's question or answer.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and null items
    match nothing.
    """
    items = queries.load_benchmark_items(spark, sf_dir)
    return _exclude_rejected(
        docs, decontamination.find_leaks(_select_keyed_texts(docs), items)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every secret and update ``n_chars``.

    All rows are kept, including duplicates. Rows with no secret, null texts included, are unchanged.
    """
    scanned = secret_scan.scan(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    masked = secret_scan.redacted(F.col("text"), F.col("secrets"))
    cleaned = scanned.select(
        "row", masked.alias("text"), (F.size("secrets") > 0).alias("changed")
    )

    def build_output_column(name: str) -> Column:
        original = F.col("row")[name]
        if name == "n_chars":
            return F.when(F.col("changed"), F.length("text")).otherwise(original)
        return F.col("text") if name == "text" else original

    return cleaned.select(
        *(build_output_column(name).alias(name) for name in docs.columns)
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into padded sequences that each follow the source mixture.

    A null or empty text yields only its end token, null sources share one queue, and duplicate rows
    are all packed.
    """
    pieces = queries.build_packed_pieces(docs)
    return packing.assemble_sequences(pieces, queries.PAD_ID, queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The result is valid until the app exits."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


def _doc_id_or_hash() -> Column:
    """Return ``doc_id`` or, if it is null, a text hash that is larger than any typical id."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + 2**62
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_id)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(_doc_id_or_hash().alias("doc_id"), "text")


def _select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add a join key and nest each row in a struct to avoid name collisions with stage columns."""
    return docs.select(_doc_id_or_hash().alias("key"), F.struct("*").alias("row"))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the rejected ids, materializing them so Spark broadcasts them only if small."""
    keys = write_scratch_table(
        rejected.select(F.col("doc_id").alias("key")).distinct(), "rejected"
    )
    return _select_keyed_rows(docs).join(keys, "key", "left_anti").select("row.*")


if __name__ == "__main__":
    main()
