"""Best-two-fit packing of tokenised documents into sequences of one length.

A sequence is filled greedily, longest pieces first. Then its smallest piece
gives way to two pieces that fill the room it leaves more tightly, if there are
such. Pieces of one length are alike, so the plan is made on the number of
pieces of each length: it has at most a few thousand kinds of sequence, whatever
the number of documents. Spark then deals the pieces out to the planned places.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.session import shared_dir

END_ID = 2
VOCABULARY = "byte_bpe_50k"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = re.compile(r"(?<!\s)\s{50000}")


@lru_cache(maxsize=1)
def _encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in ``folder``, in the faster of its two libraries."""
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    special = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json")).get_added_tokens_decoder()
    return tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={t.content: i for i, t in special.items()})


@lru_cache(maxsize=1)
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))


def encode(text: str, folder: str) -> list[int]:
    """Token ids of ``text``; names of special tokens in it become those tokens.

    The faster library gives up on very long white space, so texts with that go to the other.
    """
    if LONG_SPACE.search(text):
        return _tokenizer(folder).encode(text, add_special_tokens=False).ids
    encoding = _encoding(folder)
    if any(name in text for name in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def tokenized_pieces(docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None,
                     with_ids: bool = False) -> DataFrame:
    """Cut every document (doc_id, text) into pieces of at most ``capacity`` tokens.

    A document is the ids of its text and an end id, so a null or empty text is
    one piece of one token. A longer document has full pieces, after a first one
    that holds the rest. Returns doc_id, piece, start, length, ids_crc32 (of the
    little-endian 32-bit ids) and, on request, ids.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.array([*encode(text or "", folder), END_ID], "<u4")
                    first = (len(ids) - 1) % capacity + 1
                    for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                        start = max(0, end - capacity) if piece else 0
                        own = ids[start:end]
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(own), own if with_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<long>")
    return rows if with_ids else rows.drop("ids")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Kinds of sequence, as lengths in falling order, and how many of each use up ``counts`` (length: pieces)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        free, kind, gap = left.copy(), [], capacity
        while len(fits := np.flatnonzero(free[:gap + 1])):
            kind.append(int(fits[-1]))
            free[kind[-1]] -= 1
            gap -= kind[-1]
        if gap and len(kind) > 1:
            smallest = kind[-1]
            free[smallest] += 1
            if pair := _tightest_pair(free, smallest, smallest + gap):
                kind = sorted([*kind[:-1], *pair], reverse=True)
        used = Counter(kind)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= times * n
        plan.append((kind, times))
    return plan


def _tightest_pair(free: np.ndarray, above: int, room: int) -> tuple[int, int] | None:
    """Two free lengths that together fill the most of ``room``, and more than ``above``."""
    for total in range(room, above, -1):
        longer = np.arange((total + 1) // 2, total)
        shorter = total - longer
        ok = (free[longer] > 0) & (free[shorter] > np.where(longer == shorter, 1, 0))
        if ok.any():
            k = int(ok.argmax())
            return int(longer[k]), int(shorter[k])
    return None


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece (length from 1 to ``capacity``, and any other columns) a sequence_id and an offset in it.

    Places in a sequence have no gaps. Equal rows are pieces of their own. An
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once, so that the running ids below stay as they are when a task runs again.
    rows = pieces.checkpoint().withColumn("_id", F.monotonically_increasing_id())
    short = rows.where(F.col("length") < capacity).withColumn("_lot", F.pmod(F.xxhash64("_id"), F.lit(parts)))
    lots = short.groupBy("length", "_lot").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in lots.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    places, taken, n_sequences = [], Counter(), 0
    for kind, times in plan_sequences(counts, capacity):
        offset = 0
        for length, each in Counter(kind).items():
            places.append((length, taken[length], taken[length] + times * each, each, n_sequences, offset))
            taken[length] += times * each
            offset += length * each
        n_sequences += times
    table = spark.createDataFrame(places, "length long, _from long, _to long, _each long, _first long, _offset long")

    before = Window.partitionBy("length").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = lots.select("length", "_lot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_lot = Window.partitionBy("length", "_lot").orderBy("_id")
    ranked = short.withColumn("_rank", F.row_number().over(in_lot) - 1).join(starts, ["length", "_lot"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).alias("r")
    at = F.col("_rank") - F.col("_from")
    # The plan has a few thousand rows at most: its size depends on the capacity alone.
    packed = ranked.join(F.broadcast(table.alias("t")), (F.col("r.length") == F.col("t.length")) & (at >= 0) & (F.col("_rank") < F.col("_to"))).select(
        *(F.col(f"r.{c}") for c in pieces.columns),
        (F.col("_first") + F.floor(at / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + F.pmod(at, F.col("_each")) * F.col("t.length")).cast("long").alias("offset"))
    full = rows.where(F.col("length") == capacity).select(
        *pieces.columns, (F.col("_id") + n_sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)
