"""Store token ids in compact binary files that a trainer can read with NumPy alone.

Ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte, and the ranks are
encoded with :mod:`pitmetry.llm.vbyte`. A folder contains the token files and ``index.json``, which stores the id of
each rank and the ordered file list. Each file is a sequence of blocks, in which all numbers are little-endian:

    header    "PTK1", then the document count, body size in bytes and CRC-32 of the body, each as uint32
    body      arrays with one entry per document: doc_id (int64), null flag (one byte) and token count (uint32);
              then the control bytes, then the data bytes

Tasks write their own files through PyArrow's file systems (local, HDFS, S3, GCS), using unique names per attempt.
The index is written last and lists only files from successful attempts.
"""

from __future__ import annotations

import itertools
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.llm import vbyte
from pitmetry.llm.common.batches import Columns, map_batches
from pitmetry.llm.common.ragged import (
    blocks,
    group_offsets,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from pitmetry.llm.common.scratch import scratch_tables
from pitmetry.llm.common.tokens import TOKEN_DTYPE, Encoder, TokenizerSpec
from pitmetry.sources.files import FileSystem

_INDEX_FILE = "index.json"
_MAGIC = b"PTK1"
_HEADER_FORMAT = "<4sIII"
_BLOCK_TOKENS = 2**17
_PREFIX_CHARS = 64


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: TokenizerSpec, end_id: int
) -> None:
    """Write the token ids of each document (doc_id, text), followed by ``end_id``, in ascending doc_id order.

    A null text is treated as empty and produces only ``end_id``. A very long text gets its own block. Duplicate rows
    are kept, ties on doc_id are ordered by text, and null doc_ids sort last. Other columns are ignored, and empty
    input produces an index with no files. Roughly one file is written per shuffle partition. ``folder`` must not
    already contain an index.
    """
    folder = FileSystem(docs.sparkSession, folder).uri(folder)
    filesystem, root = fs.FileSystem.from_uri(folder)
    if filesystem.get_file_info(f"{root}/{_INDEX_FILE}").is_file:
        raise FileExistsError(f"{folder} already holds token files")
    filesystem.create_dir(root)

    # Prefixes sort like the full texts and are small enough for Spark to sample, so they can split a skewed or null id.
    by_id = F.asc_nulls_last("doc_id")
    text_prefix = F.substring("text", 1, _PREFIX_CHARS)
    partitioned = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        by_id, text_prefix
    )
    indexed = partitioned.sortWithinPartitions(by_id, "text").withColumn(
        "place", F.monotonically_increasing_id()
    )
    with scratch_tables(docs.sparkSession) as save:
        schema = "place long, documents int, block binary"
        tokenised = save(map_batches(indexed, _tokenise, schema, vocabulary, end_id))
        counts = map_batches(
            tokenised.select("block"), _count_ids, "id long, count long"
        ).groupBy("id")
        counts = counts.agg(F.sum("count").alias("count")).toArrow()
        ids = counts.sort_by([("count", "descending"), ("id", "ascending")])[
            "id"
        ].to_numpy()
        files = map_batches(
            tokenised,
            _write_files,
            "name string, documents long, tokens long",
            folder,
            ids,
        ).toArrow()

    with filesystem.open_output_stream(f"{root}/{_INDEX_FILE}") as stream:
        stream.write(
            json.dumps(
                {
                    "ids_by_rank": ids.tolist(),
                    "files": files.sort_by("name").to_pylist(),
                }
            ).encode()
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian uint32 values. A corrupt file raises an error.
    """
    folder = FileSystem(spark, folder).uri(folder)
    filesystem, root = fs.FileSystem.from_uri(folder)
    with filesystem.open_input_stream(f"{root}/{_INDEX_FILE}") as stream:
        index = json.loads(stream.read())
    offsets = lengths_to_offsets([file["tokens"] for file in index["files"]])
    names = pa.array([file["name"] for file in index["files"]], pa.string())
    files = spark.createDataFrame(
        pa.table({"name": names, "start": offsets[:-1], "stop": offsets[1:]})
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    ids = np.array(index["ids_by_rank"], TOKEN_DTYPE)
    return map_batches(
        files.repartition(max(len(names), 1)), _read_files, schema, folder, ids
    )


def _pack_block(doc_ids: pa.Array, offsets: np.ndarray, tokens: np.ndarray) -> bytes:
    ids = doc_ids.fill_null(0).to_numpy().astype("<i8")
    null_mask = np.asarray(doc_ids.is_null())
    body = b"".join(
        (ids, null_mask, np.diff(offsets).astype("<u4"), *vbyte.encode(tokens))
    )
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_ids), len(body), zlib.crc32(body))
        + body
    )


def _unpack_blocks(
    stream: pa.NativeFile,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (doc_ids, offsets, tokens) for each block in the stream. The inverse of :func:`_pack_block`."""
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        magic, n_docs, body_size, checksum = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC or zlib.crc32(body := stream.read(body_size)) != checksum:
            raise ValueError("a block of a token file is damaged")
        ids, null_mask, lengths, encoded = np.split(
            np.frombuffer(body, np.uint8), np.array([8, 9, 13]) * n_docs
        )
        offsets = lengths_to_offsets(lengths.view("<u4"))
        tokens = vbyte.decode(*np.split(encoded, [-(-offsets[-1] // 4)]), offsets[-1])
        yield pa.array(ids.view("<i8"), mask=null_mask.view(bool)), offsets, tokens


def _tokenise(
    batches: Iterable[pa.RecordBatch], vocabulary: TokenizerSpec, end_id: int
) -> Iterator[Columns]:
    """Tokenise the texts into blocks of raw token ids, since the frequency ranks aren't known yet."""
    encoder = Encoder(vocabulary, end_id)
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        for rows in blocks(offsets, _BLOCK_TOKENS):
            doc_offsets = offsets[rows.start : rows.stop + 1]
            block = _pack_block(
                batch["doc_id"][rows],
                doc_offsets,
                ids[doc_offsets[0] : doc_offsets[-1]],
            )
            yield {
                "place": batch["place"][rows][:1],
                "documents": [len(doc_offsets) - 1],
                "block": [block],
            }


def _count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for _, _, ids in _unpack_blocks(
            pa.BufferReader(unpack_bytes(batch["block"])[0])
        ):
            prev_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(prev_counts)] += prev_counts
    yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}


def _iter_blocks_with_run_start(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield a task's blocks, keyed by the start position of their run of consecutive documents."""
    run_start = next_position = None
    for batch in batches:
        positions = batch["place"].to_numpy()
        doc_counts = batch["documents"].to_numpy()
        for start, stop in itertools.pairwise(
            group_offsets(positions - lengths_to_offsets(doc_counts)[:-1])
        ):
            run_start = (
                run_start if positions[start] == next_position else positions[start]
            )
            next_position = positions[stop - 1] + doc_counts[stop - 1]
            yield run_start, batch["block"][start:stop]


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, ids_by_rank: np.ndarray
) -> Iterator[Columns]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, TOKEN_DTYPE)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for run_start, chunks in itertools.groupby(
        _iter_blocks_with_run_start(batches), key=itemgetter(0)
    ):
        name = f"{run_start:016x}-{uuid.uuid4().hex[:12]}.tok"
        n_docs = 0
        n_tokens = 0
        with filesystem.open_output_stream(f"{root}/{name}") as stream:
            for _, chunk in chunks:
                for doc_ids, offsets, ids in _unpack_blocks(
                    pa.BufferReader(unpack_bytes(chunk)[0])
                ):
                    stream.write(_pack_block(doc_ids, offsets, ranks_by_id.take(ids)))
                    n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(ids)
        yield {"name": [name], "documents": [n_docs], "tokens": [n_tokens]}


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, ids_by_rank: np.ndarray
) -> Iterator[Columns]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    for file in (file for batch in batches for file in batch.to_pylist()):
        start = file["start"]
        with filesystem.open_input_stream(f"{root}/{file['name']}") as stream:
            for doc_ids, offsets, ranks in _unpack_blocks(stream):
                ids = pack_bytes(ids_by_rank.take(ranks), offsets)
                yield {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
                start += offsets[-1]
        if start != file["stop"]:
            raise ValueError(
                f"the token file {file['name']} is damaged: its length isn't that of the index"
            )
