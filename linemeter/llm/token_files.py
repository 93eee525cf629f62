"""Store token ids as fixed-size blocks that are transposed into planes and compressed.

A token directory holds two Parquet tables, so Spark can commit and list them on any storage:

``chunks``
    One file per shard (a ``doc_id`` range). The shard's ids are split into blocks of ``block_ids``
    (the last may be shorter). Each row stores one block as zstandard frames, one per plane, and
    lists the documents that overlap it.
``index``
    One row per chunk with its global start offset, sizes, ``doc_id`` range and file name. The
    index is written last, so a directory without one is incomplete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemeter.functions.literals import long_array
from linemeter.llm import arrays, planes, tasks
from linemeter.llm.corpus import shard_by_doc_id, select_texts
from linemeter.llm.expressions import concat_binary
from linemeter.llm.tokenizer import TokenizerFile
from linemeter.storage.workspace import LARGE_ROW_OPTIONS

# ``offset`` and ``doc_offsets`` are token offsets relative to the start of the shard.
_CHUNK_SCHEMA = (
    "shard int, offset long, n_ids int, plane_bits int, planes array<binary>, "
    "doc_ids array<long>, doc_offsets array<long>, doc_lengths array<long>"
)
_INDEX_SCHEMA = (
    "shard int, offset long, start long, n_ids int, plane_bytes array<int>, "
    "first_doc_id long, last_doc_id long, file string"
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes, and ``path`` must not exist. A null or
    empty text is stored as just ``end_id``. Null ids sort first and duplicate rows are kept, with
    ties on ``doc_id`` broken deterministically by text. An empty input gives an empty dataset.
    Long texts span as many blocks as needed, and other columns are ignored.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and block_ids positive")
    tokenizer = TokenizerFile.read(tokenizer_path)
    encode = partial(_encode_shard, tokenizer, end_id, block_ids, plane_bits)
    chunks_df = tasks.map_partitions(
        shard_by_doc_id(select_texts(documents, id_col, text_col)),
        encode,
        _CHUNK_SCHEMA,
    )
    chunks_df.write.options(**LARGE_ROW_OPTIONS).parquet(
        f"{path}/chunks", compression="none"
    )

    written_df = _read_chunks(documents.sparkSession, path)
    # Collects only one row per output file.
    shard_sizes = dict(written_df.groupBy("shard").agg(F.sum("n_ids")).collect())
    shard_starts = [
        0,
        *accumulate(shard_sizes.get(n, 0) for n in range(max(shard_sizes, default=0))),
    ]
    written_df.select(
        "shard",
        "offset",
        (long_array(shard_starts)[F.col("shard")] + F.col("offset")).alias("start"),
        "n_ids",
        F.transform("planes", lambda plane: F.octet_length(plane)).alias("plane_bytes"),
        F.array_min("doc_ids").alias("first_doc_id"),
        F.array_max("doc_ids").alias("last_doc_id"),
        F.col("_metadata.file_name").alias("file"),
    ).write.parquet(f"{path}/index")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk index of a token directory."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every stored document.

    ``start`` is the document's global token offset, and ``ids`` are little-endian unsigned
    32-bit integers. Only documents that span multiple blocks are shuffled.
    """
    first_chunks_df = read_chunk_index(spark, path).where(F.col("offset") == 0)
    shard_starts = dict(first_chunks_df.select("shard", "start").collect())

    def read_fragments(of_whole_documents: bool) -> DataFrame:
        return tasks.map_partitions(
            _read_chunks(spark, path),
            partial(_decode_pieces, shard_starts, of_whole_documents),
            "doc_id long, start long, n_tokens long, offset long, ids binary",
        )

    sorted_fragments = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated_ids = concat_binary(sorted_fragments).alias("ids")
    multi_block_df = (
        read_fragments(False)
        .groupBy("doc_id", "start", "n_tokens")
        .agg(concatenated_ids)
    )
    return read_fragments(True).drop("offset").unionByName(multi_block_df)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Return the token ids in ``[start, stop)``, using the index to skip other chunks."""
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
    index_entries = (
        read_chunk_index(spark, path).where(overlaps).orderBy("start").collect()
    )
    if not index_entries:
        return np.empty(0, "<u4")
    file_paths = {f"{path}/chunks/{entry['file']}" for entry in index_entries}
    first = index_entries[0]
    last = index_entries[-1]
    shard = F.col("shard")
    offset = F.col("offset")
    chunks = (
        spark.read.schema(_CHUNK_SCHEMA)
        .parquet(*file_paths)
        .where((shard > first["shard"]) | (offset >= first["offset"]))
        .where((shard < last["shard"]) | (offset <= last["offset"]))
        .toArrow()
        .sort_by([("shard", "ascending"), ("offset", "ascending")])
    )
    ids = np.concatenate([_ids(chunk) for chunk in chunks.to_pylist()])
    return ids[max(start - first["start"], 0) : stop - first["start"]]


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")


def _ids(chunk: dict) -> np.ndarray:
    return planes.decompress(chunk["planes"], chunk["n_ids"], chunk["plane_bits"])


def _encode_shard(
    tokenizer: TokenizerFile,
    end_id: int,
    block_ids: int,
    plane_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Stream a shard's token ids into blocks, buffering them until a block is full."""
    buffer, offset = np.empty(0, tokenizer.load().id_type), 0
    doc_ids, bounds = [], np.zeros(1, np.int64)

    def flush_block(shard: int) -> tasks.Columns:
        nonlocal buffer, offset, doc_ids, bounds
        block, buffer = buffer[:block_ids], buffer[block_ids:]
        n_docs = np.searchsorted(bounds, offset + len(block))
        chunk = {
            "shard": [shard],
            "offset": [offset],
            "n_ids": [len(block)],
            "plane_bits": [plane_bits],
            "planes": [planes.compress(block, plane_bits)],
            "doc_ids": [doc_ids[:n_docs]],
            "doc_offsets": [bounds[:n_docs]],
            "doc_lengths": [np.diff(bounds[: n_docs + 1])],
        }
        offset += len(block)
        n_finished = np.searchsorted(bounds, offset, "right") - 1
        doc_ids, bounds = doc_ids[n_finished:], bounds[n_finished:]
        return chunk

    for batch in batches:
        shard = batch["shard"][0].as_py()
        ids, batch_bounds = tokenizer.load().encode(batch["text"], end_id)
        buffer = np.concatenate([buffer, ids])
        doc_ids += batch["doc_id"].to_pylist()
        bounds = np.concatenate([bounds, bounds[-1] + batch_bounds[1:]])
        while len(buffer) >= block_ids:
            yield flush_block(shard)
    if len(buffer):
        yield flush_block(shard)


def _decode_pieces(
    shard_starts: dict[int, int],
    of_whole_documents: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Yield single-chunk documents if ``of_whole_documents``, else fragments of the others."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (chunk,) = batch.slice(row_idx, 1).to_pylist()
            offsets = np.array(chunk["doc_offsets"])
            lengths = np.array(chunk["doc_lengths"])
            bounds = np.append(np.maximum(offsets - chunk["offset"], 0), chunk["n_ids"])
            mask = (np.diff(bounds) == lengths) == of_whole_documents
            yield {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()).filter(mask),
                "start": shard_starts[chunk["shard"]] + offsets[mask],
                "n_tokens": lengths[mask],
                "offset": chunk["offset"] + bounds[:-1][mask],
                "ids": arrays.to_binary(_ids(chunk), bounds).filter(mask),
            }
