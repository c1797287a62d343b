"""Repeated byte strings removed across documents, by suffix arrays of shards.

Documents are laid down in blocks. Each string of ``length`` bytes belongs to
the shard that the least hash among its short substrings names, so equal strings
meet in one shard wherever they stand. Strings whose least hash occurs in one
document alone are settled at once; the others are sent to their shard, where a
suffix array with common prefixes puts equal ones side by side, and the smallest
doc_id of each run keeps its copy.

A string that a block holds in several documents is sent once, so the traffic of
a text copied all over the corpus grows with the blocks, not with the copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import Block, load_block, store_blocks
from tidemark.llm.suffixes import LONGEST, sort_suffixes
from tidemark.llm.words import BYTE_VALUES, mix, powers
from tidemark.session import new_output_dir, shuffles_freed

GRAM = 16  # bytes hashed to choose a string's shard
STRETCH = 256  # strings sent together at most
END = 0xFF  # no UTF-8 text holds this byte


class Stretches(NamedTuple):
    """Neighbouring strings with the same least hash."""

    starts: np.ndarray
    counts: np.ndarray  # strings, each starting a byte after the last
    hashes: np.ndarray
    docs: np.ndarray  # place of the document in the block


def _stretches(data: np.ndarray, bounds: np.ndarray, length: int, slice_bytes: int = 1 << 18) -> Stretches:
    """The stretches of a block, found a few texts at a time so that the arrays stay in the processor's cache."""
    parts, i = [], 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + slice_bytes, "right")) - 1)
        found = _stretches_of_slice(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], length)
        parts.append(found._replace(starts=found.starts + bounds[i], docs=found.docs + i))
        i = j
    return Stretches(*map(np.concatenate, zip(*parts)))


def _stretches_of_slice(data: np.ndarray, bounds: np.ndarray, length: int) -> Stretches:
    n = len(data) - length + 1
    sizes = np.diff(bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    if n <= 0:
        return Stretches(*(np.zeros(0, t) for t in (int, int, np.uint64, int)))
    least = mix(_sums(data)(np.arange(len(data) - GRAM + 1), GRAM))
    width = length - GRAM + 1
    reach = 1
    while reach < width:  # least[i] covers the next ``reach`` substrings
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = doc[:n] == doc[length - 1:]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:n] != doc[:n - 1])
    starts = np.flatnonzero(new & inside)
    # A document's last strings end its last stretch.
    ends = np.minimum(np.append(np.flatnonzero(new), n)[np.searchsorted(np.flatnonzero(new), starts, "right")],
                      bounds[1:][doc[starts]] - length + 1)
    pieces = -(-(ends - starts) // STRETCH)
    which = np.repeat(np.arange(len(starts)), pieces)
    begin = starts[which] + (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    return Stretches(begin, np.minimum(ends[which] - begin, STRETCH), least[starts][which], doc[starts][which])


def _sums(data: np.ndarray):
    """A function that hashes the ``n`` bytes at each of some positions."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return lambda at, n: (sums[at + n] - sums[at]) * down[at]


def _string_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, slice_bytes: int = 1 << 18) -> np.ndarray:
    """Hashes of the strings at the ascending ``starts``, a few at a time so that their running sums take little memory."""
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = int(np.searchsorted(starts, starts[i] + slice_bytes))
        low, high = starts[i], (starts[i:j] + sizes[i:j]).max()
        hashes[i:j] = _sums(data[low:high])(starts[i:j] - low, sizes[i:j])
        i = j
    return mix(hashes) + sizes.astype(np.uint64)


class Open(NamedTuple):
    """The stretches of a block that other documents may share, and which of them stand for equal ones."""

    found: Stretches
    first: np.ndarray  # for each stretch: the place, in ``sent``, of the equal one with the smallest doc_id
    sent: np.ndarray


def _open_stretches(block: Block, length: int, elsewhere: np.ndarray) -> Open:
    """``elsewhere``: the sorted hashes that other blocks have too."""
    found = _stretches(block.data, block.bounds, length)
    by_hash = np.lexsort((found.docs, found.hashes))
    hashes, docs = found.hashes[by_hash], found.docs[by_hash]
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
    sizes = np.diff(np.append(heads, len(hashes)))
    several = docs[heads] != docs[heads + sizes - 1] if len(heads) else np.zeros(0, bool)
    if len(elsewhere):
        at = np.minimum(np.searchsorted(elsewhere, hashes[heads]), len(elsewhere) - 1)
        several |= elsewhere[at] == hashes[heads]
    keep = np.zeros(len(hashes), bool)
    keep[by_hash] = np.repeat(several, sizes)
    keep &= block.known[found.docs]
    found = Stretches(*(x[keep] for x in found))
    content = _string_hashes(block.data, found.starts, found.counts + length - 1)
    order = np.lexsort((found.starts, block.ids[found.docs], content))
    head = np.append(True, content[order][1:] != content[order][:-1])[:len(order)]
    first = np.zeros(len(order), np.int64)
    first[order] = np.cumsum(head) - 1
    return Open(found, first, order[head])


def _shard(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups by shard, and where each shard starts in it."""
    shard = (hashes % np.uint64(n_shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(n_shards + 1))


def _in_two_blocks(table: pa.Table) -> pa.Table:
    """Of the hashes of one shard: those that several blocks have, for each block."""
    parts = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["hashes"]]
    values, n = np.unique(np.concatenate(parts), return_counts=True)
    twice = values[n > 1]
    return pa.table({"path": table["path"], "hashes": pa.array([np.intersect1d(p, twice, True).tobytes() for p in parts], pa.binary())})


def _settle_shard(table: pa.Table, length: int, memory: int) -> pa.Table:
    """Of the stretches of one shard: runs (stretch, from, to) of strings that a smaller doc_id has too, for each block."""
    unpack = zstandard.ZstdDecompressor().decompress
    text = np.concatenate([np.frombuffer(unpack(v.as_py()), np.uint8) for v in table["texts"]])
    ids = [np.frombuffer(v.as_buffer(), np.int64) for v in table["ids"]]
    places = np.concatenate([np.frombuffer(v.as_buffer(), np.int64) for v in table["places"]])
    owner = np.concatenate(ids)
    ends = np.flatnonzero(text == END)
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends - starts

    # Equal stretches are sorted as one, that of the smallest doc_id; the others lose all their strings.
    content = _string_hashes(text, starts, sizes)
    order = np.lexsort((owner, content))
    head = np.append(True, content[order][1:] != content[order][:-1])
    one = order[head]
    stands_for = np.empty(len(order), np.int64)
    stands_for[order] = np.cumsum(head) - 1
    later = owner > owner[one][stands_for]

    take = np.repeat(starts[one] - np.cumsum(sizes[one] + 1) + sizes[one] + 1, sizes[one] + 1) + np.arange((sizes[one] + 1).sum())
    stretch, at = _taken_strings(text[take], owner[one], length, memory)
    edges = np.flatnonzero(np.append(True, (stretch[1:] != stretch[:-1]) | (at[1:] != at[:-1] + 1))) if len(at) else at
    last = np.append(edges[1:], len(at)) - 1
    run_of, run_from, run_to = stretch[edges], at[edges], at[last] + 1 if len(at) else at

    # Stretches that came from the same document's copy share its runs.
    rest = np.flatnonzero(~later)
    low, high = (np.searchsorted(run_of, stands_for[rest], side) for side in ("left", "right"))
    which = np.repeat(rest, high - low)
    pick = np.repeat(high - np.cumsum(high - low), high - low) + np.arange(len(which))
    gone = np.flatnonzero(later)
    every = np.concatenate([gone, which])
    runs = np.column_stack([places[every], np.append(np.zeros(len(gone), int), run_from[pick]),
                            np.append(sizes[gone] - length + 1, run_to[pick])])
    by_place = np.argsort(every, kind="stable")
    cuts = np.searchsorted(every[by_place], np.cumsum([0, *map(len, ids)]))
    runs = runs[by_place]
    return pa.table({"path": table["path"], "runs": pa.array([runs[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})


def _taken_strings(text: np.ndarray, owner: np.ndarray, length: int, memory: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings that a stretch with a smaller ``owner`` holds too: their stretch and place in it, in that order.

    Each stretch of ``text`` ends with END.
    """
    ends = np.flatnonzero(text == END)
    starts = np.append(0, ends[:-1] + 1)
    stretch_at = np.repeat(np.arange(len(ends)), ends - starts + 1)
    order, shared = sort_suffixes(text, memory)
    # What is left near the end of a stretch is too short for a string.
    full = order + length <= ends[stretch_at[order]]
    group = np.cumsum(shared < length)[full]
    order = order[full]
    own = owner[stretch_at[order]]
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.minimum.reduceat(own, heads) if len(heads) else own
    taken = np.zeros(len(text), bool)
    taken[order[np.repeat(least, np.diff(np.append(heads, len(order)))) < own]] = True
    at = np.flatnonzero(taken)
    return stretch_at[at], at - starts[stretch_at[at]]


def _joined(values: list | None, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values or []), kind)


def remove_repeats(docs: DataFrame, length: int = 50, block_bytes: int = 8 << 20, shard_bytes: int = 2 << 20,
                   memory: int = 64 << 20, with_text: bool = False) -> DataFrame:
    """Remove from the documents (doc_id, text) what documents with smaller doc_ids hold too.

    Texts are UTF-8 bytes, null ones empty. A byte goes if it lies in a string
    of ``length`` bytes (from 16 to 56) that also starts in a document with a
    smaller doc_id; all strings are judged on the texts as given. Rows with the
    same doc_id leave each other alone, and rows without one take no part.

    Returns a row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes), kept_sha256 and, on request, text: what is left,
    without characters that lost some of their bytes.

    Work goes by blocks of ``block_bytes`` and shards of about ``shard_bytes``;
    ``memory`` bounds what waits in the suffix sorter's queues before it spills.
    """
    if not GRAM <= length <= LONGEST:
        raise ValueError(f"length must lie between {GRAM} and {LONGEST}")
    spark = docs.sparkSession
    folder = new_output_dir(spark, "repeats")
    blocks = store_blocks(docs.select(F.col("doc_id").cast("long"), "text"), folder, block_bytes)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(parts, (blocks.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes)

    def read_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            block = load_block(path)
            hashes = np.unique(_stretches(block.data, block.bounds, length).hashes)
            order, cuts = _shard(hashes, n_shards)
            some = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "shard": some, "path": [path] * len(some),
                "hashes": pa.array([hashes[order[cuts[k]:cuts[k + 1]]].tobytes() for k in some], pa.binary())})

    spread = blocks.select("path").repartition(max(parts, 1), "path")
    hashes = spread.mapInArrow(read_hashes, "shard long, path string, hashes binary")
    twice = hashes.groupBy("shard").applyInArrow(_in_two_blocks, "path string, hashes binary")
    twice = twice.groupBy("path").agg(F.collect_list("hashes").alias("hashes"))
    # Read twice below, so it is kept.
    with shuffles_freed(spark):
        marked = blocks.select("path").join(twice.hint("merge"), "path", "left").repartition(max(parts, 1), "path").checkpoint()

    def read_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for row in (r for b in batches for r in b.to_pylist()):
            block = load_block(row["path"])
            found, _, sent = _open_stretches(block, length, np.sort(_joined(row["hashes"], np.uint64)))
            order, cuts = _shard(found.hashes[sent], n_shards)
            for k in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[k]:cuts[k + 1]]
                at, sizes = found.starts[sent[own]], found.counts[sent[own]] + length
                take = np.repeat(at - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                text = block.data[np.minimum(take, len(block.data) - 1)]
                text[np.cumsum(sizes) - 1] = END
                yield pa.RecordBatch.from_pydict({
                    "shard": [int(k)], "path": [row["path"]], "texts": [pack(text.tobytes())],
                    "ids": [block.ids[found.docs[sent[own]]].tobytes()], "places": [own.tobytes()]})

    stretches = marked.mapInArrow(read_stretches, "shard long, path string, texts binary, ids binary, places binary")
    settled = stretches.groupBy("shard").applyInArrow(lambda t: _settle_shard(t, length, memory), "path string, runs binary")
    settled = settled.groupBy("path").agg(F.collect_list("runs").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = load_block(row["path"])
            gone = _removed(block, length, np.sort(_joined(row["hashes"], np.uint64)), _joined(row["runs"], np.int64).reshape(-1, 3))
            rows = []
            for k, (i, j) in enumerate(zip(block.bounds[:-1], block.bounds[1:])):
                own = gone[i:j]
                left = block.data[i:j][~own].tobytes()
                spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(len(own) and own[0])
                rows.append((int(block.ids[k]) if block.known[k] else None, int(j - i), int(own.sum()), spans,
                             hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if with_text else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    out = marked.join(settled.hint("merge"), "path", "left").select("path", "hashes", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    return out if with_text else out.drop("text")


def _removed(block: Block, length: int, elsewhere: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which bytes of a block go, given the settled ``runs`` (stretch sent, from, to)."""
    found, first, sent = _open_stretches(block, length, elsewhere)
    depth = np.zeros(len(block.data) + 1, np.int32)

    def mark(start: np.ndarray, stop: np.ndarray) -> None:
        np.add.at(depth, start, 1)
        np.add.at(depth, stop + length - 1, -1)

    owner = block.ids[found.docs]
    later = owner > owner[sent[first]] if len(first) else np.zeros(0, bool)
    mark(found.starts[later], (found.starts + found.counts)[later])
    # The rest stand in the document whose copy was sent: its runs are theirs.
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    same = np.flatnonzero(~later)
    low, high = (np.searchsorted(runs[:, 0], first[same], side) for side in ("left", "right"))
    which = np.repeat(same, high - low)
    pick = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(which))
    mark(found.starts[which] + runs[pick, 1], found.starts[which] + runs[pick, 2])
    return np.cumsum(depth[:-1], dtype=np.int32) > 0
