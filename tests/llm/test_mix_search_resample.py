"""Source mixes, ranked search and resampling against plain Python versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing, resampling, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: frequent and rare words, repeats, and empty, null, odd and long ones."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdé9ßN", k=draw.randint(1, 6))) for _ in range(150)]
    new = lambda n: draw.choice([" ", ", ", "--"]).join(draw.choices(vocabulary, [1 / (i + 1) for i in range(150)], k=n))
    out = [None, "", " \n ", "!?", "one", "A-b_c `d` É", "x\x00y", " " * 3000, new(30_000)]
    return out + [new(draw.randint(1, 120)) for _ in range(250)] + [out[-1], "one", "one"] + [new(40)] * 15


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "p", 7, -1.0) for i, t in enumerate(texts)]  # the last three clash with names used inside
    return spark.createDataFrame(rows, "doc_id long, text string, part string, words long, score double").repartition(5).cache()


# ---------------------------------------------------------------- mixes

def test_routes_cost_least():
    draw = random.Random(8)
    for _ in range(150):
        sizes = [draw.randint(1, 2) for _ in range(draw.randint(1, 3))]
        members = [draw.sample([0, 1], draw.randint(1, 2)) for _ in sizes]
        targets = [draw.randint(0, 4) for _ in range(2)]
        links = [(p, s) for p, own in enumerate(members) for s in own]
        best = None
        for flow in itertools.product(range(5), repeat=len(links)):
            given, got = Counter(), Counter()
            for (p, s), n in zip(links, flow):
                given[p] += n
                got[s] += n
            if all(given[p] <= 2 * size for p, size in enumerate(sizes)) and all(got[s] <= t for s, t in enumerate(targets)):
                value = (-sum(flow), sum(max(0, given[p] - size) for p, size in enumerate(sizes)))
                best = min(best or value, value)
        taken = mixing.route(sizes, members, targets, 2)
        assert (-sum(taken), sum(max(0, n - size) for n, size in zip(taken, sizes))) == best


def test_targets_are_reshared_until_none_is_above_its_cap(spark):
    sizes = {"b": 100, "a": 10, "ü": 40, "c": 0, None: 300, "d": 7, "z": 90}
    got = {r.source: r.target for r in mixing.capped_targets(
        spark.createDataFrame([*sizes.items()], "source string, source_size long"), [5, 2, 1], 2).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 2 * sizes[s]]
        if not above:
            break
        for s in above:
            target[s] = 2 * sizes[s]
            left -= target[s]
    assert got == pytest.approx({**target, **share})


def test_mix_meets_the_targets_of_overlapping_sources(spark):
    draw = random.Random(1)
    rows = [(i, draw.randint(1, 300), draw.choice([["a"], ["a", "b"], ["b", "a", "a"], ["b"], ["c"], [None]])) for i in range(3000)]
    rows += [(5000, 0, ["a"]), (5001, None, ["b"]), (5002, 9, None), (5003, 9, []), (5004, 9, ["no target"]), (None, 5, ["c"])]
    table = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>").repartition(7)
    words = Counter()
    for _, size, sources in rows:
        words[tuple(sorted(set(sources or []), key=str))] += size or 0
    targets = {"a": 1.9 * words[("a",)], "b": 1.2 * words[("b",)], "c": 2.5 * words[("c",)], None: 0.25 * words[(None,)]}
    got = mixing.mix(table, spark.createDataFrame([*targets.items()], "source string, target double"), most=3).collect()
    again = mixing.mix(table.repartition(2), spark.createDataFrame([*targets.items()], "source string, target double"), most=3).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    taken = Counter()
    for r in got:
        taken[tuple(sorted(set(r.sources or []), key=str))] += r.size * r.times
    both = taken[("a",)] + taken[("b",)] + taken[("a", "b")]
    assert both == pytest.approx(targets["a"] + targets["b"], abs=5)
    assert taken[("c",)] == pytest.approx(targets["c"], abs=3) and taken[(None,)] == pytest.approx(targets[None], abs=3)
    # The words of a and b reach both targets once each, so none of their documents is repeated.
    assert max(r.times for r in got if r.sources and set(r.sources) & {"a", "b"}) == 1
    assert {r.times for r in got if r.doc_id in (5002, 5003, 5004)} == {0} and {r.times for r in got if r.sources == ["c"]} == {2, 3}


def test_empty_mixes(spark):
    none = spark.createDataFrame([], "doc_id long, size long, sources array<string>")
    targets = spark.createDataFrame([("a", 5.0)], "source string, target double")
    assert mixing.mix(none, targets).count() == 0
    assert mixing.capped_targets(spark.createDataFrame([], "source string, source_size long"), [1]).count() == 0
    [row] = mixing.mix(spark.createDataFrame([(1, 9, ["a"])], none.schema), targets.limit(0)).collect()
    assert row.times == 0


# ---------------------------------------------------------------- search

def search_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(rows, queries, k):
    """Every document scored for every query."""
    own = [(i, Counter(search_terms(t))) for i, t in rows]
    own = [(i, c) for i, c in own if c]
    n_docs, n_words = len(own), sum(sum(c.values()) for _, c in own)
    holders = Counter(w for _, c in own for w in c)
    out = {}
    for item, text in queries:
        scores = []
        for i, c in own:
            malus = 25 + 75 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * malus))
                        for w in search_terms(text) if w in c)
            if score and i is not None:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            out[item, rank] = (i, -score)
    return out


def test_search_finds_what_scoring_everything_finds(spark, docs, texts):
    draw = random.Random(6)
    queries = [(i, " ".join(draw.choices(search_terms(texts[8]), k=draw.choice([1, 2, 5, 30])))) for i in range(40)]
    queries += [(100, None), (101, ""), (102, "one ONE one"), (103, "unheard"), (104, texts[8]), (105, "é É 9")]
    asked = spark.createDataFrame(queries + queries[:2] + [(None, "one")], "item_id long, text string")
    more = spark.createDataFrame([(None, "one unheardof"), (None, None)], "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(more)
    index = search.build_index(table, shard_bytes=4000)
    assert index.count() > 5
    want = plain_search([*enumerate(texts), (None, "one unheardof")], queries, 10)
    for limit in (search.QUERY_BYTES, 500):
        found = search.search(index, asked, 10, query_bytes=limit).collect()
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == want and len(found) == len(want)


def test_pruned_search_of_many_small_blocks(monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 3)
    draw = np.random.default_rng(2)
    lengths = draw.integers(0, 40, 400)
    word = (draw.pareto(0.7, lengths.sum()) * 3).astype(np.uint64) % np.uint64(300)
    ids = draw.permutation(400)
    index = search.index_shard(ids, lengths, word)
    n_docs, n_words = int((lengths > 0).sum()), int(lengths.sum())
    owner = np.repeat(np.arange(400), lengths)
    unpacked = Counter()
    read = search.Shard.read
    monkeypatch.setattr(search.Shard, "read", lambda self, at, block=None: (unpacked.update([block is None]), read(self, at, block))[1])
    for _ in range(60):
        known = np.unique(draw.integers(0, 300, 6)).astype(np.uint64)
        weights = draw.integers(1, 4000, len(known))
        shard = search.Shard(index, known, n_docs, n_words)
        scores, found = search.search_shard(shard, np.arange(len(known)), weights, 5, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        want = np.zeros(400, np.int64)
        for w, weight in zip(known, weights):
            times = np.bincount(owner[word == w], minlength=400)
            want += weight * np.where(times, 10**9 * times // (1000 * times + 8 * (25 + 75 * lengths * n_docs // n_words)), 0)
        order = np.lexsort((ids, -want))[:5]
        order = order[want[order] > 0]
        assert found.tolist() == ids[order].tolist() and scores.tolist() == want[order].tolist()
    assert unpacked[False] > 0  # some lists were only read by the block


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    silent = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    some = search.build_index(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    assert search.search(search.build_index(none), asked).count() == search.search(search.build_index(silent), asked).count() == 0
    assert search.search(some, asked.limit(0)).count() == 0 and search.search(some, asked).count() == 1


# ---------------------------------------------------------------- resampling

def plain_features(text, shortest, longest):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(own), [" ".join(own[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(own) - n + 1)]


@pytest.mark.parametrize("shortest,longest", [(1, 1), (1, 2), (2, 3)])
def test_resampling_matches_plain_version(spark, docs, texts, shortest, longest):
    target = [texts[9], "one", None, ""]
    bucket = lambda f: crc32(f.encode()) % 97
    own = [plain_features(t, shortest, longest) for t in texts]
    s = Counter(bucket(f) for _, found in own for f in found)
    t = Counter(bucket(f) for text in target for f in plain_features(text, shortest, longest)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97)))) for b in range(97)}
    want = {}
    for i, (n_words, found) in enumerate(own):
        h = int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i, (n, _) in enumerate(own) if n >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(fit[:len(fit) * 30 // 100], 1):
        want[i][3] = rank
    rows = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, 97, shortest, longest, seed=5)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows.collect()} == want


def test_words_of_long_texts_are_whole(texts):
    for text in texts[4:20]:
        whole = [*resampling.word_offsets(text)]
        assert whole == [*resampling.word_offsets(text, piece=7)]
        assert all(text[a:b].translate(LOWER) == w for w, a, b in whole)


def test_resampling_of_nothing_and_of_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    got = resampling.resample(rows, none, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3] and {r.n_features for r in got if r.doc_id == 2} == {0}
