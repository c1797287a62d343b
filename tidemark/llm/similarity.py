"""Exact Jaccard join of documents on word shingles, by the size of their sets.

Small sets are joined by their subsets: two similar sets share a subset of a
fixed size, and a small set has few of them. Large sets are joined through
inverted lists of their rarest shingles, of which two similar sets share at
least one. The size at which one way gets dearer than the other is worked out
from the data.

Links are wanted only as connected components. So each list first compares its
members with one pivot; whatever that joins needs no further comparison, and a
group of thousands of near copies costs about as many comparisons, not their
square. Lists that still hold several components go on with the next pivots, each
time four times as many, or with all their open pairs once these are few. No pair
that could be similar and join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.words import byte_slices, distinct_shingles, mix, split_words
from tidemark.session import shared_dir, shuffles_freed


BITS, MOST_BITS = 1024, 8192  # of the parities that go with each list entry
AT_ONCE = 2000  # documents whose sets are held together
SAME_SET = ["n", "set_a", "set_b"]  # equal for documents with equal sets


def least_overlap(n: int, m: int, percent: int) -> int:
    """The smallest intersection that makes sets of ``n`` and ``m`` elements similar."""
    return -(-percent * (n + m) // (100 + percent))


def smallest_partner(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def subset_keys(shingles: np.ndarray, percent: int) -> list[int]:
    """Hashes of the subsets by which a small set meets all sets similar to it that are no larger than the boundary.

    For each size of a smaller partner, and its own: the subsets as large as the
    least overlap of two sets of that size.
    """
    keys = []
    for size in range(smallest_partner(len(shingles), percent), len(shingles) + 1):
        chosen = np.array([*combinations(range(len(shingles)), least_overlap(size, size, percent))])
        keys.append(mix(mix(shingles[chosen]).sum(1) + np.uint64(size)))
    return np.concatenate(keys)


def prefix_length(n: int, percent: int) -> int:
    """So many of a set's first elements, in any common order, hold one of each similar set's first ones."""
    return n - smallest_partner(n, percent) + 1


def choose_boundary(list_length: float, percent: int) -> int:
    """The largest set size for which subsets cost less than scanning lists of ``list_length`` members."""
    n = 1
    while sum(comb(n + 1, least_overlap(a, a, percent)) for a in range(smallest_partner(n + 1, percent), n + 2)) \
            <= prefix_length(n + 1, percent) * list_length:
        n += 1
    return n


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    ids = batch["doc_id"].to_pylist()
    for first, data, bounds in byte_slices(batch["text"], 1 << 19):
        for k, shingles in enumerate(distinct_shingles(split_words(data, bounds), size)):
            yield ids[first + k], shingles


def _parities(shingles: np.ndarray, bits: int = BITS) -> np.ndarray:
    """A bit for each of ``bits`` classes of elements: whether their number is odd."""
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _entry_bits(n: int) -> int:
    """Classes for the parities of ``n`` elements.

    Unrelated sets differ in about half of all classes, similar ones in 2 n / 9 at
    most with 80 per cent, so the classes have to grow with the sets to tell them apart.
    """
    return min(MOST_BITS, max(BITS, 1 << (6 * n // 10).bit_length()))


def _long_parities(shingles: np.ndarray) -> np.ndarray | None:
    """Parities of two to four classes for each element, where list entries have fewer than that."""
    bits = 1 << (2 * len(shingles)).bit_length()
    return _parities(shingles, bits) if bits > BITS else None


def _profile(docs: DataFrame, size: int, often: int = 4) -> DataFrame:
    """A row for each document (doc_id, n, two hashes of its set, parities, those of long sets) and for each shingle that a task sees often (n, key)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            rows, held, parities, long_parities = [], [], [], []
            for doc_id, s in _sets(batch, size):
                rows.append((doc_id, len(s), int(s.sum()) & 2**63 - 1, int(mix(s ^ np.uint64(77)).sum()) & 2**63 - 1))
                parities.append(_parities(s, _entry_bits(len(s))))
                long_parities.append(_long_parities(s))
                held.append(s)
            shingles, counts = np.unique(np.concatenate(held), return_counts=True) if held else ([], np.zeros(0))
            common = np.flatnonzero(counts >= often)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.int64()),
                                              *(pa.array(p, pa.list_(pa.int64())) for p in (parities, long_parities))], names)
            if len(common):
                none = pa.nulls(len(common), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, pa.array(counts[common]), none, none, pa.array(shingles[common].view(np.int64)),
                     *[pa.nulls(len(common), pa.list_(pa.int64()))] * 2], names)

    names = ["doc_id", "n", "set_a", "set_b", "key", "parities", "long_parities"]
    return docs.mapInArrow(
        read, "doc_id long, n long, set_a long, set_b long, key long, parities array<long>, long_parities array<long>")


def _list_entries(docs: DataFrame, size: int, percent: int, boundary: int, common: np.ndarray) -> DataFrame:
    """Rows (key, doc_id, n, set_a): the lists in which each document meets those similar to it.

    ``common`` holds frequent shingles, rarest first; all others count as rarer.
    """
    by_value = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_value], by_value))

    def keys(s: np.ndarray) -> np.ndarray:
        found = []
        if len(s) <= boundary:
            found.append(subset_keys(s, percent))
        # A set that is small itself can still meet one beyond the boundary.
        if len(s) * 100 // percent > boundary:
            values, rank = shared.value
            at = np.minimum(np.searchsorted(values, s), max(0, len(values) - 1))
            order = np.where(values[at] == s, rank[at] + 1, 0) if len(values) else np.zeros(len(s), int)
            found.append(s[np.argsort(order, kind="stable")[:prefix_length(len(s), percent)]])
        return np.concatenate(found)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            held = [(doc_id, len(s), int(s.sum()) & 2**63 - 1, keys(s)) for doc_id, s in _sets(batch, size) if len(s) and doc_id is not None]
            if held:
                times = [len(k) for *_, k in held]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([k for *_, k in held]).view(np.int64)),
                     *(pa.array(np.repeat(np.array(c, np.int64), times)) for c in list(zip(*held))[:3])],
                    ["key", "doc_id", "n", "set_a"])

    return docs.mapInArrow(read, "key long, doc_id long, n long, set_a long")


def _packed_texts(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, packed): compressed texts, several times smaller than their sets of hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = [press((text or "").encode()) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return docs.mapInArrow(pack, "doc_id long, packed binary")


def _odd_classes(x: Column, y: Column) -> Column:
    """In how many classes the parities ``x`` and ``y`` differ, where one may have twice as many classes."""
    return F.aggregate(F.zip_with(_folded(x, y), _folded(y, x), lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda s, v: s + v)


def _folded(x: Column, y: Column) -> Column:
    """``x`` with each two classes joined that are one in ``y``, if ``y`` has half as many."""
    half = F.size(y)
    return F.when(F.size(x) == 2 * half, F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda v, w: v.bitwiseXOR(w))).otherwise(x)


def _long_sets_may_be_similar(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the larger parities of long sets don't rule out."""
    x, y = (known.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("long_parities").alias(f"odd_{c}")) for c in ("a", "b"))
    apart = _odd_classes(F.col("odd_a"), F.col("odd_b"))
    within = apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    # Without parities on either side, the pair stays open.
    return pairs.join(x, "a").join(y, "b").where(F.coalesce(within, F.lit(True))).select("a", "b").distinct()


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the rows ``a`` and ``b`` (n, parities) can have similar sets.

    A class of elements whose parity differs has an element that only one set
    holds, so sets with more such classes than similar sets may differ in are
    not similar. Neither are sets of too different sizes.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = _odd_classes(F.col(f"{a}.parities"), F.col(f"{b}.parities"))
    within = apart * (100 + percent) <= (n + m) * (100 - percent)
    # Without a number, the classes of the two can't be compared, and the pair stays open.
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & F.coalesce(within, F.lit(True))


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, keep = batch.slice(at, 200), []
                x_sets, y_sets = (
                    _sets(pa.RecordBatch.from_arrays([part[c], pa.array([unpack(v.as_py()).decode() for v in part[f"text_of_{c}"]], pa.string())],
                                                     ["doc_id", "text"]), size) for c in ("a", "b"))
                for (_, x), (_, y) in zip(x_sets, y_sets):
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("packed").alias("text_of_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("packed").alias("text_of_a")), "a")
    return joined.select("a", "b", "text_of_a", "text_of_b").mapInArrow(check, "a long, b long")


def _components(docs: DataFrame, percent: int, size: int, most_common: int, open_pairs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The profile of each document, the first document of each distinct set, and the component of each of those that links."""
    profile = _profile(docs, size).checkpoint()
    frequent = profile.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("n").alias("n"))
    top = frequent.orderBy(F.desc("n"), "key").limit(most_common).toPandas()
    common = top["key"].to_numpy(np.int64).view(np.uint64)[::-1].copy()
    known = profile.where(F.col("key").isNull())
    firsts = known.where(F.col("n") > 0).groupBy(*SAME_SET).agg(F.min("doc_id").alias("first"))
    n_docs, occurrences = known.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # The list a shingle is found in, on average, once the common ones stand last in every set.
    squares = frequent.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0.0
    rest = squares - float((top["n"].astype(float) ** 2).sum())
    boundary = choose_boundary(1 + max(0.0, rest) / max(1, occurrences), percent)

    # Keep the lists with different sets in them, one document for each set.
    in_list = Window.partitionBy("key")
    entries = _list_entries(docs, size, percent, boundary, common)
    entries = entries.withColumn("low", F.min("set_a").over(in_list)).withColumn("high", F.max("set_a").over(in_list))
    members = entries.where(F.col("low") < F.col("high")).groupBy("key", "set_a", "n").agg(F.min("doc_id").alias("doc_id"))
    # Near copies share many lists with the same members; one of those is enough.
    members = members.withColumn("all", F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).over(in_list))
    members = members.select(F.col("all").alias("list"), "doc_id").distinct().checkpoint()

    texts = _packed_texts(docs).join(members.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    listed = known.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    parities = listed.select("doc_id", "n", "parities")
    each = Window.partitionBy("list")

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
        return _similar(_long_sets_may_be_similar(pairs, listed, percent), texts, size, percent).checkpoint()

    # Most of a group of copies comes together when each document meets the first one of its lists.
    nearest = members.withColumn("b", F.min("doc_id").over(each)).groupBy("doc_id").agg(F.min("b").alias("b"))
    nearest = nearest.where(F.col("doc_id") != F.col("b")).join(parities, "doc_id")
    links = compare(nearest.alias("a").join(parities.alias("b"), (F.col("a.b") == F.col("b.doc_id")) & _may_be_similar("a", "b", percent)))
    turn, pivots = 1, 1
    while True:
        labels = components(links)
        state = members.join(labels, F.col("doc_id") == F.col("node"), "left").select(
            "list", "doc_id", F.coalesce("component", "doc_id").alias("label"))
        state = state.withColumn("lowest", F.min("label").over(each)).withColumn("highest", F.max("label").over(each))
        state = state.where(F.col("lowest") < F.col("highest")).drop("lowest", "highest")
        state = state.withColumn("turn", F.row_number().over(each.orderBy("doc_id"))).checkpoint()
        by_label = state.where(F.col("turn") >= turn).groupBy("list", "label").agg(F.count("*").alias("c")).groupBy("list").agg(
            ((F.sum("c") * F.sum("c") - F.sum(F.col("c") * F.col("c"))) / 2).alias("pairs"))
        left = by_label.agg(F.sum("pairs")).first()[0]
        if not left:
            break
        last = left <= open_pairs * n_docs
        state = state.join(parities, "doc_id")
        pivot = F.col("b.turn") >= turn if last else F.col("b.turn").between(turn, turn + pivots - 1)
        links = links.unionByName(compare(state.alias("a").join(
            state.alias("b"), (F.col("a.list") == F.col("b.list")) & pivot & (F.col("a.turn") > F.col("b.turn"))
            & (F.col("a.label") != F.col("b.label")) & _may_be_similar("a", "b", percent))))
        if last:
            break
        turn, pivots = turn + pivots, pivots * 4

    # A repeated doc_id ties the sets of its rows together.
    repeated = known.where(F.col("n") > 0).join(firsts, SAME_SET).where(F.col("doc_id").isNotNull())
    ties = repeated.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where(F.col("a") < F.col("b")).select("a", "b")
    return known, firsts, components(links.unionByName(ties))


def similar_groups(docs: DataFrame, percent: int = 80, size: int = 5, most_common: int = 1 << 16,
                   open_pairs: int = 100) -> DataFrame:
    """Group the documents (doc_id, text) whose shingle sets are similar, directly or through others.

    Words are parted by ASCII white space, A-Z in lower case. A set holds the
    distinct runs of ``size`` words, or the whole text if it has fewer. Two
    documents link when their sets' intersection is at least ``percent`` per cent
    of their union. Null and empty texts have an empty set and no links.

    Returns a row for each row of ``docs``: doc_id, n_shingles and component_id,
    the smallest doc_id reachable by links. Rows that repeat a doc_id count as
    linked; those without a doc_id link with nothing and have no component.

    ``most_common`` shingles at most are told apart by how frequent they are. All
    open pairs are compared at once when there are fewer than ``open_pairs`` for
    each document.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with shuffles_freed(docs.sparkSession):
        known, firsts, labels = _components(docs, percent, size, most_common, open_pairs)
    out = known.join(firsts, SAME_SET, "left").join(labels, F.col("first") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))

