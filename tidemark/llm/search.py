"""Ranked word search over many documents by Block-Max MaxScore.

Documents are indexed in shards of bounded size. A shard keeps, for each word, a
list of the documents that hold it, cut into blocks. A block has packed places
and counts, and in the open the figures that bound what any of its documents can
score. To search a shard, the lists are taken from the highest bound to the lowest:

* as long as a document in none of the lists so far could still get in among the
  best, the next list is essential: all of it is read and added up;
* the remaining lists only serve documents found before. Each has to be able to get
  in with the best that its block offers, else it goes before the block is unpacked.

Every task keeps the best documents of its shards, and Spark merges them.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import ASCII_LOWER, BYTES, byte_slices, split_words
from tidemark.operators.dedup import top_n_per_key
from tidemark.session import new_output_dir
from tidemark.sinks.files import stored

NOT_A_WORD = np.array([b < 0x80 and not chr(b).isalnum() for b in BYTES])
NO_ID = np.iinfo(np.int64).min
BLOCK = 128  # documents in a block
SHARD_BYTES = 16 << 20  # text in a shard, unless a single document is longer
QUERY_BYTES = 32 << 20  # text of the queries that are looked for in one pass


def _words(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of the texts: place of the first text, bytes, words of each text, hashes of all words."""
    for first, data, bounds in byte_slices(text):
        words = split_words(data, bounds, NOT_A_WORD, ASCII_LOWER)
        yield first, len(data), np.diff(words.firsts), words.hashes


# ---------------------------------------------------------------- index

def index_shard(ids: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The index of documents with ``ids``, given the number of words of each and all their words in order."""
    order = np.argsort(hashes, kind="stable")
    word, doc = hashes[order], np.repeat(np.arange(len(ids)), lengths)[order]
    new_word = np.ones(len(word), bool)
    new_word[1:] = word[1:] != word[:-1]
    new_entry = new_word.copy()
    new_entry[1:] |= doc[1:] != doc[:-1]
    at = np.flatnonzero(new_entry)
    doc, times = doc[at], np.diff(at, append=len(word))
    lists = np.flatnonzero(new_word[at])  # first entry of each list
    sizes = np.diff(lists, append=len(at))
    blocks = np.flatnonzero((np.arange(len(at)) - np.repeat(lists, sizes)) % BLOCK == 0)
    firsts = doc[blocks]
    index = {"ids": ids, "lengths": lengths, "words": word[at][lists], "sizes": sizes, "block_first": firsts}
    if len(at):
        index["block_times"] = np.maximum.reduceat(times, blocks)
        index["block_length"] = np.minimum.reduceat(lengths[doc], blocks)
        places = doc - np.repeat(firsts, np.diff(blocks, append=len(at)))
        index["place_width"], index["places"] = _pack(places, lists, sizes)
        index["times_width"], index["times"] = _pack(times, lists, sizes)
    return index


def _pack(values: np.ndarray, lists: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values in one, two or four bytes each, as the largest value of their list needs; and the width of each list."""
    largest = np.maximum.reduceat(values, lists)
    width = np.select([largest < 1 << 8, largest < 1 << 16], [1, 2], 4).astype(np.uint8)
    own = np.repeat(width, sizes)
    start = np.cumsum(own, dtype=np.int64) - own
    packed = np.zeros(int(own.sum(dtype=np.int64)), np.uint8)
    for byte in range(4):
        some = own > byte
        packed[start[some] + byte] = values[some] >> 8 * byte & 255
    return width, packed


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index every row of ``docs`` (doc_id, text) in files below the shared folder.

    Returns a row for each shard: path, docs (those with a word) and words (with
    repeats). Null texts have no words. Only paths go through Spark; the files of a
    task that failed are never listed.
    """
    folder = new_output_dir(docs.sparkSession, "search")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, place = pafs.FileSystem.from_uri(folder)
        held, size = [], 0

        def close() -> pa.RecordBatch:
            ids, lengths, hashes = (np.concatenate(part) for part in zip(*held))
            name, file = f"{uuid.uuid4().hex}.npz", io.BytesIO()
            np.savez(file, **index_shard(ids, lengths, hashes))
            with fs.open_output_stream(f"{place}/{name}") as out:
                out.write(file.getbuffer())
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "docs": [int((lengths > 0).sum())], "words": [int(lengths.sum())]})

        for batch in batches:
            # Without an id a document counts, but can't be found.
            ids = batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, n_bytes, lengths, hashes in _words(batch["text"]):
                if held and size + n_bytes > shard_bytes:
                    yield close()
                    held, size = [], 0
                held.append((ids[first:first + len(lengths)], lengths, hashes))
                size += n_bytes
        if held:
            yield close()

    fs, place = pafs.FileSystem.from_uri(folder)
    fs.create_dir(place, recursive=True)
    return stored(docs.select("doc_id", "text").mapInArrow(write, "path string, docs long, words long"), "search")


# ---------------------------------------------------------------- search

class Queries(NamedTuple):
    ids: np.ndarray
    firsts: np.ndarray  # for each query, the place of its first word in the two arrays below; then their length
    words: np.ndarray  # places in known
    times: np.ndarray
    known: np.ndarray  # hashes of all words that the queries hold, sorted


def _query_blocks(queries: DataFrame, limit: int) -> Iterator[Queries]:
    """The words of ``queries`` (item_id, text), in blocks of about ``limit`` bytes of text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, lengths, hashes in _words(batch["text"]):
                bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["item_id"].cast(pa.int64()).slice(first, len(lengths)),
                                                  pa.ListArray.from_arrays(bounds, hashes.view(np.int64))], ["id", "words"])

    def block(rows: list) -> Queries:
        known = np.unique(np.concatenate([np.array(r["words"], np.int64) for r in rows]).view(np.uint64))
        own = [np.unique(np.array(r["words"], np.int64).view(np.uint64), return_counts=True) for r in rows]
        firsts = np.cumsum([0, *(len(words) for words, _ in own)])
        return Queries(np.array([r["id"] for r in rows]), firsts, np.searchsorted(known, np.concatenate([w for w, _ in own])),
                       np.concatenate([n for _, n in own]), known)

    held, size = [], 0
    for row in queries.mapInArrow(read, "id long, words array<long>").toLocalIterator():
        if row["words"]:
            held.append(row)
            size += 8 * len(row["words"])
        if size >= limit:
            yield block(held)
            held, size = [], 0
    if held:
        yield block(held)


class Shard:
    """An opened index: the lists of the words that queries hold, with bounds for the given collection."""

    def __init__(self, index: dict[str, np.ndarray], known: np.ndarray, docs: int, words: int):
        self.index, self.ids = index, index["ids"]
        self.nameless = np.flatnonzero(self.ids == NO_ID)
        self.malus = 25 + 75 * index["lengths"] * docs // words
        at = np.minimum(np.searchsorted(index["words"], known), len(index["words"]) - 1)
        self.list_of = np.where(index["words"][at] == known, at, -1)
        n_blocks = -(-index["sizes"] // BLOCK)
        self.first_block = np.concatenate([[0], np.cumsum(n_blocks)])
        # The most frequent use in the shortest text: no document of the block can do better.
        self.block_best = part_score(index["block_times"], 25 + 75 * index["block_length"] * docs // words)
        self.list_best = np.maximum.reduceat(self.block_best, self.first_block[:-1])
        self.starts = {name: np.concatenate([[0], np.cumsum(index["sizes"] * index[f"{name}_width"])]) for name in ("place", "times")}
        self.whole = {}

    def _values(self, name: str, at: int, first: int, last: int) -> np.ndarray:
        width = int(self.index[f"{name}_width"][at])
        data = self.index["places" if name == "place" else name]
        start = self.starts[name][at]
        return data[start + first * width:start + last * width].view(f"<u{width}").astype(np.int64)

    def read(self, at: int, block: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Unpack list ``at``, or one block of it: the documents and what the word adds to the score of each."""
        size, first_block = int(self.index["sizes"][at]), self.first_block[at]
        first, last = (0, size) if block is None else (block * BLOCK, min(size, (block + 1) * BLOCK))
        firsts = self.index["block_first"][first_block:self.first_block[at + 1]]
        base = np.repeat(firsts, BLOCK)[:size] if block is None else firsts[block]
        docs = self._values("place", at, first, last) + base
        return docs, part_score(self._values("times", at, first, last), self.malus[docs])

    def essential(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """A whole list, kept for the next query."""
        if at not in self.whole:
            self.whole[at] = self.read(at)
        return self.whole[at]


def part_score(times: np.ndarray, malus: np.ndarray) -> np.ndarray:
    """What a word adds for each unit of its weight: more for more uses, less in longer texts."""
    return 1_000_000_000 * times // (1000 * times + 8 * malus)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal ones by smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_shard(shard: Shard, words: np.ndarray, weights: np.ndarray, k: int,
                 best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (scores and ids) with the documents of ``shard`` that get in among the ``k`` best.

    A document that could only tie with the last one stays, since its id may be smaller.
    """
    lists = shard.list_of[words]
    lists, weights = lists[lists >= 0], weights[lists >= 0]
    bounds = weights * shard.list_best[lists]
    order = np.argsort(-bounds)
    lists, weights = lists[order], weights[order]
    rest = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0]])  # the most that this list and those after it add
    least = int(best[0][-1]) if len(best[0]) == k else 1
    scores = np.zeros(len(shard.ids), np.int64)
    done = 0
    while done < len(lists) and rest[done] >= least:
        docs, part = shard.essential(lists[done])
        scores[docs] += weights[done] * part
        scores[shard.nameless] = 0
        done += 1
        if len(scores) >= k:
            least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero((scores > 0) & (scores + rest[done] >= least))
    scores = scores[found]
    for i in range(done, len(lists)):
        if not len(found):
            break
        blocks = np.arange(shard.first_block[lists[i]], shard.first_block[lists[i] + 1])
        block = np.searchsorted(shard.index["block_first"][blocks], found, "right") - 1
        offer = np.where(block >= 0, weights[i] * shard.block_best[blocks[np.maximum(block, 0)]], 0)
        stay = scores + offer + rest[i + 1] >= least
        found, scores, block = found[stay], scores[stay], block[stay]
        for b in np.unique(block[block >= 0]):
            docs, part = shard.read(lists[i], int(b))
            mine = np.flatnonzero(block == b)
            at = np.minimum(np.searchsorted(docs, found[mine]), len(docs) - 1)
            scores[mine] += np.where(docs[at] == found[mine], weights[i] * part[at], 0)
    return best_of(np.concatenate([best[0], scores]), np.concatenate([best[1], shard.ids[found]]), k)


def _load(path: str) -> dict[str, np.ndarray]:
    fs, place = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(place) as source:
        return dict(np.load(io.BytesIO(source.read())))


def search(index: DataFrame, queries: DataFrame, k: int = 10, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents of ``index`` for every text of ``queries`` (item_id, text).

    Words are runs of ASCII letters, digits and characters beyond ASCII; only A-Z
    are lower-cased. Rare words weigh more, further uses of a word in a document
    add less and less, and long documents need more uses. All of it is in whole
    numbers, so that scores are equal wherever they are computed. Words that a
    query repeats count as often.

    Returns item_id, rank, doc_id and score; equal scores are ranked by doc_id.
    Queries without a word, or whose words no document holds, have no rows; nor have
    queries and documents without an id. Of several texts for one item_id, the first
    in order counts. The queries go to the tasks in blocks of
    ``query_bytes``, so a pass over the index has a bounded broadcast.
    """
    spark = index.sparkSession
    total = index.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    empty = spark.createDataFrame([], "item_id long, rank long, doc_id long, score long")
    if not total["words"]:
        return empty
    shards = index.where(F.col("words") > 0).select("path")
    n_shards = shards.count()
    shards = shards.repartition(min(n_shards, 4 * spark.sparkContext.defaultParallelism))
    results = empty
    queries = queries.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.min("text").alias("text"))
    for block in _query_blocks(queries, query_bytes):
        results = results.unionByName(_search_block(shards, block, total["docs"], total["words"], k))
    return results


def _search_block(shards: DataFrame, block: Queries, n_docs: int, n_words: int, k: int) -> DataFrame:
    spark = shards.sparkSession
    asked = spark.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(asked.value.known), np.int64)
        for batch in batches:
            for path in batch["path"].to_pylist():
                index = _load(path)
                at = np.minimum(np.searchsorted(index["words"], asked.value.known), len(index["words"]) - 1)
                holders += np.where(index["words"][at] == asked.value.known, index["sizes"][at], 0)
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(holders[at])], ["word", "holders"])

    held = shards.mapInArrow(count, "word long, holders long").groupBy("word").agg(F.sum("holders").alias("n")).toPandas()
    holders = np.zeros(len(block.known))
    holders[held["word"].to_numpy(np.int64)] = held["n"].to_numpy()
    weight = spark.sparkContext.broadcast(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = asked.value
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(own.ids)
        for batch in batches:
            for path in batch["path"].to_pylist():
                shard = Shard(_load(path), own.known, n_docs, n_words)
                for q, (first, last) in enumerate(zip(own.firsts[:-1], own.firsts[1:])):
                    words = own.words[first:last]
                    best[q] = search_shard(shard, words, weight.value[words] * own.times[first:last], k, best[q])
        found = [len(ids) for _, ids in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(own.ids, found)), pa.array(np.concatenate([ids for _, ids in best])),
            pa.array(np.concatenate([scores for scores, _ in best]))], ["item_id", "doc_id", "score"])

    heaps = shards.mapInArrow(find, "item_id long, doc_id long, score long")
    return top_n_per_key(heaps, ["item_id"], [F.desc("score"), "doc_id"], k).select("item_id", "rank", "doc_id", "score")
