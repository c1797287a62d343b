"""Documents drawn by how much their words look like those of a target text.

Each run of words is a feature and falls into one of a fixed number of buckets.
A bucket gains if it is more frequent in the target than in all documents; the
gains of its features are a document's weight. The draw adds seeded Gumbel noise to
the weights and takes the highest sums, which is sampling without replacement with
odds by weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tidemark.session import shared_dir
from tidemark.sinks.files import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PIECE = 1 << 20  # characters of a text that are split at a time
KEPT_FEATURES = 1 << 18  # buckets that a task remembers


def word_offsets(text: str, piece: int = PIECE) -> Iterator[tuple[str, int, int]]:
    """The words of ``text``, A-Z lower-cased, with the offsets of each.

    Long texts are split in pieces, which end between words.
    """
    split, gap = Split(Regex(BETWEEN_WORDS), "removed"), re.compile(BETWEEN_WORDS)
    text = text.encode().lower().decode()  # of bytes, only ASCII letters have a lower case
    start = 0
    while start < len(text):
        cut = gap.search(text, start + piece)
        end = cut.start() + 1 if cut else len(text)
        for word, (first, last) in split.pre_tokenize_str(text[start:end]):
            yield word, start + first, start + last
        start = end


def features(text: str, shortest: int = 1, longest: int = 1) -> tuple[int, list[str]]:
    """The number of words of ``text``, and its runs of ``shortest`` to ``longest`` words, joined by one space."""
    words, firsts, lasts = [], [], []
    at = 0
    for word, first, last in word_offsets(text):
        words.append(word)
        firsts.append(at)  # where the word lies once single spaces part the words
        at += last - first
        lasts.append(at)
        at += 1
    if longest == 1:
        return len(words), words
    line = " ".join(words)
    return len(words), [line[first:last] for n in range(shortest, longest + 1) for first, last in zip(firsts, lasts[n - 1:])]


def feature_buckets(texts: DataFrame, buckets: int = 10_000, shortest: int = 1, longest: int = 1) -> DataFrame:
    """Rows (id, n_words, buckets) for ``texts`` (id, text): the CRC-32 of each feature modulo ``buckets``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, own = [], []
                for text in part["text"].to_pylist():
                    n_words, found = features(text or "", shortest, longest)
                    for feature in found:
                        if feature not in known:
                            known[feature] = crc32(feature.encode()) % buckets
                    counts.append(n_words)
                    own.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
                    if len(known) > KEPT_FEATURES:
                        known.clear()
                bounds = np.cumsum([0, *map(len, own)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(bounds, np.concatenate(own))],
                                                 ["id", "n_words", "buckets"])

    return texts.mapInArrow(read, "id long, n_words long, buckets array<int>")


def bucket_gains(raw: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """The gain of each bucket, in whole thousandths of a natural logarithm; both tables come from ``feature_buckets``."""

    def histogram(rows: DataFrame) -> np.ndarray:
        counted = rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().toPandas()  # a row a bucket at most
        counts = np.zeros(buckets)
        counts[counted["bucket"].to_numpy(np.int64)] = counted["count"].to_numpy()
        return counts

    s, t = histogram(raw), histogram(target)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             shortest: int = 1, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to the ``target`` texts.

    ``docs`` has (doc_id, text), ``target`` has text. Returns a row for every document:
    doc_id, n_features, weight, score and rank. The drawn ones are ranked from 1,
    highest score first, equal scores by doc_id; others have no rank. The noise in the
    score depends on doc_id and ``seed`` alone, so reruns agree. A null or empty text has
    no features and weight 0, and so has every text if no document and no target has a
    word. Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    counted = stored(feature_buckets(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), buckets, shortest, longest), "resample")
    wanted = feature_buckets(target.select(F.lit(0).cast("long").alias("id"), "text"), buckets, shortest, longest)
    # One number for each bucket, however many documents there are.
    gains = spark.sparkContext.broadcast(bucket_gains(counted, wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["buckets"]
            bounds = own.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains.value[own.values.to_numpy()[bounds[0]:bounds[-1]]])])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_words"], pa.array(np.diff(bounds).astype(np.int64)),
                                              pa.array(np.diff(sums[bounds - bounds[0]]))], ["doc_id", "n_words", "n_features", "weight"])

    rows = counted.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    rows = rows.withColumns({"score": F.col("weight") + noise, "too_short": F.col("n_words") < least_words})
    return _ranked(rows, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(rows: DataFrame, percent: int) -> DataFrame:
    """Add the rank of the drawn rows: their place in an order that is spread over many partitions."""
    order = ["too_short", F.desc("score"), "doc_id", "tie"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(parts, *order)
                  .withColumn("part", F.spark_partition_id()), "resample")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.count("*").alias("n"), F.count_if(~F.col("too_short")).alias("fit"))
    totals = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.expr(f"sum(fit) over () * {int(percent)} div 100").alias("draws"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    # One row for each partition: its size is bound by the partition count.
    return rows.join(F.broadcast(totals), "part").withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("draws"), F.col("rank")))
