"""Token ids in training order, in shards of fixed-size records.

The documents' ids, each with an end mark, form one long stream that is cut into
sequences of equal size. A keyed permutation gives every sequence its slot in the
training order: a Feistel network shuffles the numbers below a power of four, and a
result beyond the last sequence is shuffled again until it is in range. Nothing is
sorted at random or kept in a table, so the same key always gives the same order.

A shard holds the records of a range of slots one after another, so the record of slot
``s`` is ``s % records`` strides into shard ``s // records``, and a stopped run goes on
from any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitfeed.llm.tokens import encoder, read_vocabulary
from kitfeed.llm.words import mix, pieces
from kitfeed.sources.scratch import Scratch

ROUNDS = 4


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots, from 0 to ``total - 1``, of sequence numbers in that range; no two share one."""
    half = np.uint64(max(1, (int(total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))

    def shuffle(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        return (left << half) | right

    out = shuffle(numbers.astype(np.uint64))
    while (beyond := out >= total).any():
        out[beyond] = shuffle(out[beyond])
    return out.astype(np.int64)


def token_stream(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """(part, start, length, ids): each row's 16-bit ids and their place among those of its input partition."""
    vocabulary = read_vocabulary(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            for part in pieces(batch, "text", 4 << 20):
                ids = [np.append(np.frombuffer(b, "<u4"), end_id) for b in encoder(vocabulary).encode(part.column("text"))]
                if max(int(i.max()) for i in ids) >= 1 << 16:
                    raise ValueError("the tokenizer has ids of more than 16 bits")
                sizes = np.array([len(i) for i in ids], np.int64)
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column("part"), pa.array(starts), pa.array(sizes), pa.array([i.astype("<u2").tobytes() for i in ids], pa.binary())],
                    ["part", "start", "length", "ids"])

    texts = docs.select(F.spark_partition_id().alias("part"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "part int, start long, length long, ids binary")


def token_shards(docs: DataFrame, tokenizer_file: str, size: int = 2048, records: int = 1024, key: int = 1, end_id: int = 0) -> DataFrame:
    """(shard, first_slot, n_records, stride, data): little-endian unsigned 16-bit ids in training order.

    ``stride`` is a record's length in bytes. The stream's last sequence is filled up with
    ``end_id``. A null text counts as an empty one, which is an end mark alone; repeated rows
    each count. An empty table gives no shards.
    """
    stream = Scratch(docs.sparkSession).store(token_stream(docs, tokenizer_file, end_id), "stream")
    sizes = stream.groupBy("part").agg(F.sum("length").alias("ids"))
    total = -(-(sizes.agg(F.sum("ids")).first()[0] or 0) // size)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))  # one row per input partition

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, offset, held = [], [], []
            for start, ids in zip(batch.column("start").to_pylist(), batch.column("ids").to_pylist()):
                at = 0
                while at < len(ids):
                    number.append((start + at // 2) // size)
                    offset.append((start + at // 2) % size)
                    end = at + 2 * (size - offset[-1])
                    held.append(ids[at:end])
                    at = end
            slot = permute(np.array(number, np.int64), total, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot // records), pa.array(slot), pa.array(offset, pa.int32()), pa.array(held, pa.binary())], ["shard", "slot", "offset", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(shard: int, data: bytearray) -> pa.RecordBatch:
            count = min(records, total - shard * records)
            data += np.full(count * size - len(data) // 2, end_id, "<u2").tobytes()
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "first_slot": shard * records, "n_records": count, "stride": 2 * size, "data": bytes(data)}],
                pa.schema([("shard", pa.int64()), ("first_slot", pa.int64()), ("n_records", pa.int32()), ("stride", pa.int32()), ("data", pa.binary())]))

        now, data = None, bytearray()
        for batch in batches:
            for shard, slot, offset, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "slot", "offset", "ids"))):
                if shard != now:
                    if now is not None:
                        yield row(now, data)
                    now, data = shard, bytearray()
                place = 2 * ((slot - shard * records) * size + offset)
                data += np.full((place - len(data)) // 2, end_id, "<u2").tobytes()
                data += ids
        if now is not None:
            yield row(now, data)

    placed = stream.join(bases, "part").select((F.col("start") + F.col("base")).alias("start"), "ids")
    cuts = placed.mapInArrow(cut, "shard long, slot long, offset int, ids binary")
    shards = max(1, -(-total // records))
    return cuts.repartition(shards, "shard").sortWithinPartitions("shard", "slot", "offset").mapInArrow(
        fill, "shard long, first_slot long, n_records int, stride int, data binary")


def read_sequences(shards: DataFrame, first: int = 0) -> DataFrame:
    """(slot, ids) from slot ``first`` on: the records as they lie in the shards, in any row order."""
    records = shards.where(F.col("first_slot") + F.col("n_records") > first).select(
        "first_slot", "stride", "data", F.explode(F.sequence(F.lit(0), F.col("n_records") - 1)).alias("i"))
    return records.select((F.col("first_slot") + F.col("i")).alias("slot"), F.substring("data", F.col("i") * F.col("stride") + 1, F.col("stride")).alias("ids")).where(
        F.col("slot") >= first)
