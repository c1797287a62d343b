"""Mixes of overlapping sources that meet a number of words for each source.

Documents that belong to the same sources are alike to the mix, so they are
added up to one row for each such pattern of membership. A min-cost flow leads
words from the patterns to the sources' targets: a pattern's words are free to
take once, dear to take twice and dearer still after that. Then whole documents
are drawn from each pattern, in an order that a seed fixes, until its words are met.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.sinks.files import stored

SLICE_BITS = 12  # a pattern's documents are counted in 4096 slices of the drawing order


def membership(sources: Column) -> Column:
    """The set of ``sources`` (an array, nulls allowed) as a text; no array is no source."""
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>")))))


def capped_targets(sizes: DataFrame, weights: list[float], most: int = 3) -> DataFrame:
    """Targets for the sources in ``sizes`` (source, source_size): all words shared out by weight.

    Sources by code point, null last, have the ``weights`` in turn. No target is
    above ``most`` times the size of its source; what that leaves over goes to the
    others by weight. The shares are ``level`` times the weight up to that cap. To
    guess that only the sources that fill up first are capped gives a level too low
    or just right, so the highest guess is the level. Adds target to ``sizes``.
    """
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_at"), F.lit(len(weights))) + 1).cast("int"))
    # Windows without a key: there is one row for each source.
    table = sizes.withColumn("_at", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    table = table.withColumns({"_weight": in_turn, "_cap": F.col("source_size") * most})
    by_fill = Window.orderBy(F.col("_cap") / F.col("_weight"), "_at")
    full = F.coalesce(F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    table = table.withColumn("_level", (F.sum("source_size").over(everything) - full) / open_weight)
    target = F.least(F.col("_cap").cast("double"), F.max("_level").over(everything) * F.col("_weight"))
    return table.select(*sizes.columns, target.alias("target"))


def route(sizes: list[int], members: list[list[int]], targets: list[int], most: int) -> list[int]:
    """How many words to take of each pattern, repeats counted, at the least cost of repetition.

    ``members`` has the sources of each pattern. Every further repetition costs
    more, and nothing else costs anything, so the cheapest flow takes all it can
    without repetition, then with one more, and so on. A path may lead words that
    were promised to one source on to another, to make room.
    """
    promised = [dict.fromkeys(own, 0) for own in members]
    holders = [[] for _ in targets]
    for p, own in enumerate(promised):
        for s in own:
            holders[s].append(p)
    taken, need = [0] * len(sizes), list(targets)
    for times in range(1, most + 1):
        for p, size in enumerate(sizes):
            while taken[p] < times * size and (path := _path_to_need(p, promised, holders, need)):
                room = [promised[giver][source] for (_, source), (giver, _) in zip(path, path[1:])]
                amount = min(times * size - taken[p], need[path[-1][1]], *room)
                for (_, source), (giver, _) in zip(path, path[1:]):
                    promised[giver][source] -= amount
                for pattern, source in path:
                    promised[pattern][source] += amount
                taken[p] += amount
                need[path[-1][1]] -= amount
    return taken


def _path_to_need(start: int, promised: list[dict[int, int]], holders: list[list[int]], need: list[int]) -> list[tuple[int, int]]:
    """The shortest chain of (pattern, source) from ``start`` to a source in need; empty if there is none.

    Each pattern after the first gives up words that it had promised to the source before it.
    """
    waiting, patterns, sources = deque([(start, [])]), {start}, set()
    while waiting:
        pattern, path = waiting.popleft()
        for source in promised[pattern].keys() - sources:
            sources.add(source)
            longer = [*path, (pattern, source)]
            if need[source] > 0:
                return longer
            for other in holders[source]:
                if other not in patterns and promised[other][source] > 0:
                    patterns.add(other)
                    waiting.append((other, longer))
    return []


def _routed(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The words to take of each pattern in one group of linked sources; a row for each pattern and source."""
    rows = rows.sort_values(["pattern", "source"])
    sources = {s: i for i, s in enumerate(rows["source"].unique())}
    patterns = rows.groupby("pattern", sort=False).agg(words=("words", "first"), members=("source", list))
    need = rows.drop_duplicates("source")["target"].round().astype("int64").tolist()
    taken = route(patterns["words"].tolist(), [[sources[s] for s in own] for own in patterns["members"]], need, most)
    return pd.DataFrame({"pattern": patterns.index, "words": patterns["words"].values, "wanted": taken})


def words_wanted(patterns: DataFrame, targets: DataFrame, most: int = 3) -> DataFrame:
    """How many words the mix wants of each pattern: rows (pattern, words, wanted).

    ``patterns`` has (pattern, sources, words). Sources that no document links are
    routed apart, each group in a task of its own, which sees a row for each
    pattern and source, however many documents there are.
    """
    each = patterns.select("pattern", "words", F.explode("sources").alias("source"), F.size("sources").alias("n"))
    each = each.withColumn("source", membership(F.array("source"))).distinct()
    several = each.where(F.col("n") > 1)
    links = several.join(several.groupBy("pattern").agg(F.min("source").alias("a")), "pattern").select("a", F.col("source").alias("b"))
    links = links.select(F.col("a").alias("node"), F.col("b").alias("component")) if several.isEmpty() else components(links)
    quotas = targets.select(membership(F.array("source")).alias("source"), "target").groupBy("source").agg(F.max("target").alias("target"))
    rows = each.join(quotas, "source").join(links.withColumnRenamed("node", "source"), "source", "left")
    rows = rows.select("pattern", "words", "source", F.coalesce("target", F.lit(0.0)).alias("target"),
                       F.coalesce("component", "source").alias("component"))
    return rows.groupBy("component").applyInPandas(lambda group: _routed(group, most), "pattern string, words long, wanted long")


def mix(docs: DataFrame, targets: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """Documents to take so that each source gets its target of words.

    ``docs`` has (doc_id, size, sources), where sources is an array and size counts
    words; ``targets`` has (source, target). Returns doc_id, size, sources and
    times, from 0 to ``most``. Every document of a pattern is taken equally often,
    and some once more: those that come first in an order drawn from doc_id and
    ``seed``, and the one that best fills what is left. So reruns agree, and rows that
    share a doc_id are taken alike. A null size counts as 0; documents without a
    source, or with none that has a target, are not taken. ``docs`` is read several
    times; give a stored table.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    docs = docs.select("doc_id", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"), "sources",
                       membership(F.col("sources")).alias("pattern"), drawn.alias("drawn"))
    in_slice = F.shiftrightunsigned("drawn", 63 - SLICE_BITS)
    slices = stored(docs.groupBy("pattern", in_slice.alias("slice")).agg(
        F.sum("size").alias("words"), F.first("sources").alias("sources")), "mix")
    patterns = slices.groupBy("pattern").agg(F.sum("words").alias("words"), F.first("sources").alias("sources"))
    wanted = words_wanted(patterns.where(F.col("words") > 0), targets, most)
    plan = stored(wanted.select("pattern", F.expr("wanted div words").alias("all"), F.expr("wanted % words").alias("more")), "mix")

    # The slice in which a pattern's further words end, and what is left for it.
    so_far = F.sum("words").over(Window.partitionBy("pattern").orderBy("slice"))
    ends = slices.join(plan, "pattern").withColumn("after", so_far)
    ends = ends.where((F.col("more") < F.col("after")) & (F.col("more") >= F.col("after") - F.col("words")))
    ends = ends.select("pattern", "slice", (F.col("more") - F.col("after") + F.col("words")).alias("left"))
    last = docs.withColumn("slice", in_slice).join(ends, ["pattern", "slice"])
    last = last.withColumn("run", F.sum("size").over(Window.partitionBy("pattern").orderBy("drawn")))
    fits = F.col("run") <= F.col("left")
    last = stored(last.groupBy("pattern").agg(
        F.coalesce(F.max(F.when(fits, F.col("drawn"))), F.shiftleft(F.first("slice"), 63 - SLICE_BITS) - 1).alias("last"),
        (F.first("left") - F.coalesce(F.max(F.when(fits, F.col("run"))), F.lit(0))).alias("gap")), "mix")
    off = F.abs(F.col("size") - F.col("gap"))
    filler = docs.join(last, "pattern").where((F.col("drawn") > F.col("last")) & (off < F.col("gap")))
    filler = filler.groupBy("pattern").agg(F.min_by("drawn", F.struct(off, "drawn")).alias("filler"))

    plan = stored(plan.join(last, "pattern", "left").join(filler, "pattern", "left"), "mix")
    more = (F.col("drawn") <= F.col("last")) | (F.col("drawn") == F.coalesce("filler", F.lit(-1)))
    times = F.coalesce(F.col("all") + more.cast("long"), F.lit(0))
    return docs.join(plan, "pattern", "left").select("doc_id", "size", "sources", times.cast("int").alias("times"))
