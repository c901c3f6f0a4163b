"""Packing token pieces into fixed-length training sequences by best fit.

Lengths are whole numbers up to the capacity, so documents of one length are
interchangeable, and so are gaps of one size. A round takes the longest
lengths still waiting, finds for each the smallest gap that holds it, and
settles by rank which document gets which gap; the gaps shrink and the next
round goes on. The rounds work on counts per length, a table that the capacity
bounds. Which piece goes where is then looked up in the tasks, from each
piece's rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import checkpointed, run_dir

#: Up to so many (task, length) counts are sent to every executor, about 20 MB; more are joined by shuffle.
BROADCAST_COUNTS = 500_000

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-pair encoder of a rank file (base64 token and id per line), with its end-of-text token."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: all full but the first."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def _pieces(ranks_file: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks_file).encode_to_numpy
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, ids = [], []
                for row, text in enumerate(part.column(1)):
                    tokens = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype(np.int32)
                    ids.append(tokens)
                    for piece, (start, length) in enumerate(cuts(len(tokens), capacity)):
                        rows.append((row, piece, start, length, seen[length]))
                        seen[length] += 1
                row, piece, start, length, order = np.array(rows, np.int64).reshape(-1, 5).T
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    pa.array(order)], ["id", "piece", "start", "length", "ids", "nth"])

    return cut


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; return runs of placements.

    A run (length, rank, n, sequence, offset) puts the n pieces of that length
    from that rank on into the n sequences from that number on, at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, many = capacity, opened, -(-waiting // (capacity // length))
                opened += many
            each = gap // length
            full = min(many, waiting // each)
            left = [(first + full, many - full, gap)]
            if full:
                for slot in range(each):
                    runs.append((length, rank, full, first, capacity - gap + slot * length))
                    rank += full
                waiting -= full * each
                left.append((first, full, gap - each * length))
            elif waiting:
                for slot in range(waiting):
                    runs.append((length, rank + slot, 1, first, capacity - gap + slot * length))
                left = [(first + 1, many - 1, gap), (first, 1, gap - waiting * length)]
                waiting = 0
            for start, n, size in left:
                if n and size:
                    if size not in gaps:
                        gaps[size] = []
                        insort(sizes, size)
                    gaps[size].append((start, n))
    return runs


def _placed(runs: list[tuple[int, int, int, int, int]]):
    """Look up (sequence, offset) for (length, rank) columns in the runs."""
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = table[np.searchsorted(starts, (length << 48) + rank, side="right") - 1].reshape(-1, 5)
            kept = [batch.column(c) for c in ("id", "piece", "start", "length", "ids")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])],
                ["id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                   end_id: int = 2, ranks_file: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns (id, piece, start, length, ids, sequence_id, offset) per piece. Every
    document ends with ``end_id``; only documents over the capacity are cut.
    Null texts count as empty and give the end token alone; rows that repeat an
    id are packed each; an empty table gives an empty result. ``ranks_file``
    must be readable on every machine and defaults to byte_bpe_50k.tiktoken in
    TOKENIZER_DIR. The pieces are written once to the shared folder.
    """
    spark = docs.sparkSession
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = f"id {kind}, piece int, start long, length long, ids array<int>"
    pieces = source.mapInArrow(_pieces(ranks_file, capacity, end_id), f"{columns}, nth long")
    path = run_dir(spark, "packing")
    pieces.withColumn("task", F.spark_partition_id()).write.parquet(path)
    pieces = spark.read.parquet(path)

    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = checkpointed(per_task.withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")))
    totals = before.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("tasks")).collect()
    offsets = before.drop("n")
    if sum(r["tasks"] for r in totals) <= BROADCAST_COUNTS:
        offsets = F.broadcast(offsets)
    ranked = pieces.join(offsets, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    runs = best_fit({r["length"]: r["n"] for r in totals}, capacity)
    return ranked.select("id", "piece", "start", "length", "ids", "rank").mapInArrow(
        _placed(runs), f"{columns}, sequence_id long, offset long")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        sums = [crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column(at)]
        yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))


def with_id_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the column ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""
    columns = ", ".join("ids_crc32 long" if f.name == "ids" else f"`{f.name}` {f.dataType.simpleString()}"
                        for f in pieces.schema)
    return pieces.mapInArrow(_checksums, columns)
