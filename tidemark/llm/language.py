"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of each language in a bounded sample of labelled
documents. The log-probabilities, a matrix of languages by hash bins, go to all
executors, where numpy scores whole batches of texts with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDERS = (1, 2, 3)
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # [language]
    log_prob: np.ndarray  # [language, bin]


def _slices(texts: list[str | None], chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``chars`` characters together, each with the place of its first; null is empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def _bins(texts: list[str], n_bins: int) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """For each order, the bin of the n-gram at each character; and the start and end of each text in turn.

    Texts are in lower case with line breaks after each, so no n-gram that starts in one reaches the next.
    """
    texts = [t.lower() for t in texts]
    gap = "\n" * max(ORDERS)
    lengths = np.array([*map(len, texts)])
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    texts = [t + gap for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    shift = np.uint32(33 - n_bins.bit_length())

    def each() -> Iterator[np.ndarray]:
        gram = codes
        for order in range(1, max(ORDERS) + 1):
            if order > 1:
                gram = gram[:-1] * np.uint32(1_000_003) + codes[order - 1:]
            if order in ORDERS:
                # Short at the end by order - 1, where only the last text's line breaks are.
                yield ((gram ^ np.uint32(order * 0x51ED270B)) * np.uint32(2_654_435_761)) >> shift

    return each(), np.column_stack([starts, starts + lengths]).ravel()


def train(docs: DataFrame, per_language: int = 4000, n_bins: int = 1 << 15, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) that have a text and a language.

    About ``per_language`` documents of each language are read, chosen by a hash
    of doc_id; all are where a language has fewer. The number of languages must
    be small: the model holds ``n_bins`` numbers for each.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    rates = docs.sparkSession.createDataFrame([(k, per_language / n) for k, n in counts.items()], "lang string, rate double")
    draw = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labelled.join(F.broadcast(rates), "lang").where((draw < F.col("rate")) & F.col("text").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, texts in _slices(batch["text"].to_pylist()):
                for lang in set(own := langs[first:first + len(texts)]):
                    total = seen.setdefault(lang, np.zeros(n_bins, np.int64))
                    each, bounds = _bins([t for t, x in zip(texts, own) if x == lang], n_bins)
                    inside = np.repeat(np.arange(len(bounds)) % 2 == 0, np.diff(bounds, append=bounds[-1]))
                    for bins in each:
                        total += np.bincount(bins[:len(inside)][inside], minlength=n_bins)
        for lang, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "bin": used, "n": total[used]})

    languages = sorted(counts)
    table = np.zeros((len(languages), n_bins))
    summed = chosen.select("lang", "text").mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    rows = summed.toPandas()  # languages x bins at most
    if len(rows):
        table[np.searchsorted(languages, rows["lang"]), rows["bin"]] = rows["n"]
    log_prob = np.log(table + smoothing) - np.log(table.sum(1, keepdims=True) + smoothing * n_bins)
    log_prior = np.log(np.array([counts[k] for k in languages], float) / max(1, sum(counts.values())))
    return LanguageModel(languages, log_prior, log_prob.astype(np.float32))


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return names, scores
    for first, own in _slices(texts):
        each, bounds = _bins(own, model.log_prob.shape[1])
        total = np.tile(model.log_prior, (len(own), 1))
        for bins in each:
            for k, row in enumerate(model.log_prob):
                total[:, k] += np.add.reduceat(row[bins], bounds, dtype=np.float64)[::2]
        best = total.argmax(1)
        share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        for i, text in enumerate(own):
            if LETTER.search(text):
                names[first + i], scores[first + i] = model.languages[best[i]], share[i]
    return names, scores


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct (lang_pred, score) for each text.

    ``score`` is the posterior probability, 0 to 1. A text that is null or has
    no letter is ``und`` with score 0, as is every text if nothing was learned.
    Ties go to the language first in alphabetical order.
    """

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = score_texts(shared.value, batch.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # Costly, so the optimizer must not copy it into a filter.
    return predict.asNondeterministic()(text)
