"""Token sequences in training order, written as fixed-stride binary shards.

Every text becomes sequences of equal length.  A keyed Feistel network permutes the numbers
0 .. N-1 of all N sequences: it shuffles the corpus without any sort, and any slot can be
computed again from the key.  Slot s stands in shard s // stride at a fixed byte offset, so a
reader goes on from any slot with one seek.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from starmart.llm.byte_bpe import SPLIT
from starmart.llm.shingles import mix
from starmart.llm.storage import new_file, open_file, saved

SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 16_384
ROUNDS = 4
TOKEN = np.dtype("<u2")


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Map 0 .. total-1 one to one onto itself.

    The network works on an even number of bits that covers ``total``; results beyond it walk
    on along their cycle until they fall inside.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], np.uint64)))

    def once(values):
        left, right = values >> shift, values & low
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & low)
        return (left << shift) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= total).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _sequences(docs: DataFrame, ranks: dict[bytes, int], end: int, length: int) -> DataFrame:
    """Rows (part, place, doc_id, piece, n_tokens, tokens); part and place number all sequences."""
    def cut(batches):
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not text:
                    continue
                ids = np.array([*encoding.encode_ordinary(text), end], TOKEN)
                for piece, first in enumerate(range(0, len(ids), length)):
                    rows.append((part, place, doc, piece, len(ids[first:first + length]),
                                 ids[first:first + length].tobytes()))
                    place += 1
            names = ("part", "place", "doc_id", "piece", "n_tokens", "tokens")
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return saved(docs.mapInArrow(
        cut, "part int, place long, doc_id long, piece int, n_tokens int, tokens binary"), "token-sequences")


def shard_name(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_shards(docs: DataFrame, folder: str, ranks: dict[bytes, int], key: int = 0,
                 length: int = SEQUENCE_TOKENS, stride: int = SHARD_SEQUENCES) -> DataFrame:
    """Write the texts of ``docs`` (doc_id, text) as shards; returns where every sequence went.

    A text's ids, closed by an end id (the first id after the vocabulary), are cut into
    sequences of ``length``; the last is filled up with end ids.  Null and empty texts have no
    sequence.  The result has doc_id, piece, n_tokens, slot and shard.  Shards are written
    whole or not at all, with content that depends only on the rows, so tasks can be repeated.
    """
    end = max(ranks.values()) + 1
    if end > np.iinfo(TOKEN).max:
        raise ValueError("the vocabulary does not fit 16-bit token ids")
    sequences = _sequences(docs.select("doc_id", "text"), ranks, end, length)
    sizes = sequences.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), "n"), "part-starts")
    total = starts.agg(F.sum("n")).first()[0] or 0

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), total, key))

    def write(batches):
        shard, out = None, None
        padding = np.full(length, end, TOKEN).tobytes()
        for batch in batches:
            tokens, shards = batch.column("tokens"), batch.column("shard").to_pylist()
            for row, number in enumerate(shards):
                if number != shard:
                    if out:
                        out.__exit__(None, None, None)
                    shard, out = number, new_file(shard_name(folder, number))
                    file = out.__enter__()
                data = tokens[row].as_py()
                file.write(data + padding[len(data):])
            yield batch.drop_columns(["tokens"])
        if out:
            out.__exit__(None, None, None)

    placed = sequences.join(F.broadcast(starts.select("part", "start")), "part").select(
        "doc_id", "piece", "n_tokens", slot(F.col("start") + F.col("place")).alias("slot"), "tokens")
    placed = placed.withColumn("shard", F.floor(F.col("slot") / stride).cast("int"))
    shards = max(1, -(-total // stride))
    ranged = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
    return saved(ranged.mapInArrow(write, "doc_id long, piece int, n_tokens int, slot long, shard int"), "shard-manifest")


def read_sequences(folder: str, first: int, count: int, length: int = SEQUENCE_TOKENS,
                   stride: int = SHARD_SEQUENCES):
    """Yield the token ids of ``count`` slots from ``first`` on, across shard borders."""
    size = length * TOKEN.itemsize
    while count > 0:
        some = min(count, stride - first % stride)
        with open_file(shard_name(folder, first // stride)) as file:
            file.seek(first % stride * size)
            for _ in range(some):
                yield np.frombuffer(file.read(size), TOKEN)
        first, count = first + some, count - some
