"""Benchmark questions found in documents, also with other numbers, names or units.

Texts become templates: a number, a name or a unit after a number is replaced
by a placeholder of its type. Windows of template words from the benchmark meet
those of the documents in a hash join. A match counts if its slots agree: what
was one value in the question is one value in the document, and what differed
still differs. Windows with few words besides their placeholders would fit
unrelated texts, so they match only with the question's own values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import BYTES, byte_slices, mix, split_words
from tidemark.session import shared_dir

DIGIT = (BYTES >= ord("0")) & (BYTES <= ord("9"))
UPPER = (BYTES >= ord("A")) & (BYTES <= ord("Z"))
# Every byte of a character beyond ASCII counts as a letter here; see _plain for the exceptions.
SEPARATOR = ~(DIGIT | UPPER | ((BYTES >= ord("a")) & (BYTES <= ord("z"))) | (BYTES >= 0x80))
SENTENCE_END = np.isin(BYTES, np.frombuffer(b".!?:\n", np.uint8))

UNITS = """
mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms ton tons lb lbs pound
pounds oz ounce ounces ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours
day days week weeks month months year years cent cents dollar dollars euro euros usd eur percent degree degrees meter meters
metre metres kilometer kilometers kilometre kilometres centimeter centimeters centimetre centimetres mph kmh kw kwh w v
""".split()

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def _plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes in lower case with typographic punctuation blanked, and where capitals were (ASCII and Latin-1)."""
    before = np.concatenate([[0], data[:-1]])
    latin = before == 0xC3
    capital = UPPER[data] | (latin & (data >= 0x80) & (data <= 0x9E) & (data != 0x97))
    plain = np.where(capital, data + 32, data).astype(np.uint8)
    # U+00A0 to U+00BF, and U+2000 to U+207F: spaces, quotation marks, dashes.
    for lead, low, high, length in ((0xC2, 0xA0, 0xBF, 2), (0xE2, 0x80, 0x81, 3)):
        at = np.flatnonzero((before == lead) & (data >= low) & (data <= high)) - 1
        for k in range(length):
            plain[at + k] = ord(" ")
    # A point or comma between digits belongs to the number.
    inner = np.flatnonzero((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) + 1
    plain[inner[DIGIT[data[inner - 1]] & DIGIT[data[inner + 1]]]] = 0xFF
    return plain, capital


def _template(data: np.ndarray, bounds: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The readings of the texts as templates; each word's own hash; first word of each text.

    A reading has for each word its template value, and that value where the
    word opens a window. Values below 4 are placeholders. In the first reading,
    whether a capital makes a name depends on the word before, so a window's
    first word is never one. In the second, every capital makes a name, also
    where a sentence starts. The last reading has no placeholders.
    """
    plain, capital = _plain(data)
    words = split_words(plain, bounds, SEPARATOR, BYTES)
    own = words.hashes
    number = DIGIT[plain[words.starts]] if len(own) else np.zeros(0, bool)
    opening = np.where(number, NUMBER, own | np.uint64(4))
    follows = np.zeros(len(own), bool)
    follows[1:] = True
    follows[words.firsts[:-1][words.firsts[:-1] < len(own)]] = False
    previous_number = np.zeros(len(own), bool)
    previous_number[1:] = number[:-1]
    # C3 leads the capitals of Latin-1, so the capital is the word's second byte.
    second = np.minimum(words.starts + 1, max(0, len(data) - 1))
    large = capital[words.starts] | ((data[words.starts] == 0xC3) & capital[second]) if len(own) else np.zeros(0, bool)
    ended = np.zeros(len(own), bool)
    if len(own):
        ended[1:] = SENTENCE_END[data[np.minimum(words.stops[:-1], len(data) - 1)]]
    value = np.where(follows & ~ended & large & ~number, NAME, opening)
    unit = follows & previous_number & np.isin(own, _unit_hashes())
    named = np.where(large & ~number, NAME, opening)
    literal = own | np.uint64(4)
    return [(np.where(unit, UNIT, value), opening), (np.where(unit, UNIT, named), named), (literal, literal)], own, words.firsts


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), SEPARATOR, BYTES).hashes


def _windows(value: np.ndarray, opening: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window that starts at each word, and how many of its words are no placeholders."""
    n = max(0, len(value) - length + 1)
    factors = mix(np.arange(length, dtype=np.uint64) + np.uint64(1 << 20)) | np.uint64(1)
    total = mix(opening[:n]) * factors[0] + np.uint64(length)
    literal = (opening[:n] > UNIT).astype(np.int32)
    spread, is_word = mix(value), (value > UNIT).astype(np.int32)
    for k in range(1, length):
        total += spread[k:k + n] * factors[k]
        literal += is_word[k:k + n]
    return mix(total), literal


def _question_readings(literal: list[np.ndarray], length: int, shortest: int) -> list[np.ndarray]:
    """For each reading, the windows of a question to look for by it, given their numbers of literal words.

    With every capital a name, a list of titles would fit any other, so a third
    of the words must stay literal.
    """
    telling = (literal[0] >= -(-length * 2 // 3)) & (length >= shortest)
    return [telling, telling & (literal[1] >= -(-length // 3)), ~telling]


def _in_map(possible: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set in the bit map ``possible``."""
    byte = possible[(keys >> np.uint64(3)) % np.uint64(len(possible))]
    return (byte >> (keys & np.uint64(7)).astype(np.uint8) & 1) == 1


def _template_windows(texts: DataFrame, lengths: list[int], possible: np.ndarray | None = None, shortest: int = 0) -> DataFrame:
    """Rows (id, length, at, key, slots) for the template windows of ``texts`` (id, text).

    ``possible`` is a bit map of keys; of documents, the windows in it are given
    in every reading. Without it the texts are questions: each window is given
    in the readings that can tell it from ordinary text, and a window below the
    greatest length must be an entire text.
    """
    shared = None if possible is None else texts.sparkSession.sparkContext.broadcast(possible)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for first, data, bounds in byte_slices(batch["text"]):
                readings, own, firsts = _template(data, bounds)
                n_words = np.diff(firsts)
                text_of = np.repeat(np.arange(len(n_words)), n_words)
                for length in lengths:
                    keys, literal = zip(*(_windows(*reading, length) for reading in readings))
                    start = text_of[:len(keys[0])]
                    inside = start == text_of[length - 1:length - 1 + len(start)]
                    if shared is None:
                        if length < max(lengths):
                            inside &= n_words[start] == length
                        wanted = [inside & some for some in _question_readings(literal, length, shortest)]
                    else:
                        wanted = [inside & _in_map(shared.value, k) for k in keys]
                    for k, (value, opening) in enumerate(readings):
                        for earlier in range(k):  # the same template by another reading
                            wanted[k] &= ~(wanted[earlier] & (keys[earlier] == keys[k]))
                        at = np.flatnonzero(wanted[k])
                        for some in np.array_split(at, len(at) // 10_000 + 1):
                            words = some[:, None] + np.arange(length)
                            slots = np.where(value[words] <= UNIT, own[words], 0).astype(np.uint64)
                            slots[:, 0] = np.where(opening[some] <= UNIT, own[some], 0)
                            yield pa.RecordBatch.from_arrays([
                                pa.array(ids[first + text_of[some]], pa.int64(), from_pandas=True),
                                pa.array(np.full(len(some), length, np.int32)),
                                pa.array(some - firsts[text_of[some]]),
                                pa.array(keys[k][some].view(np.int64)),
                                pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * length, slots.view(np.int64).ravel()),
                            ], ["id", "length", "at", "key", "slots"])

    return texts.mapInArrow(read, "id long, length int, at long, key long, slots array<long>")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 13, shortest: int = 5,
                         map_bytes: int = 1 << 21) -> DataFrame:
    """Which documents (doc_id, text) hold which questions of ``benchmark`` (item_id, text), changed values included.

    A document holds a question if they share a window of ``window`` template
    words with slots that agree. Shorter questions are looked for as a whole.
    Where less than two thirds of the words are literal, or a question has fewer
    than ``shortest`` words, all values must be the question's own. Texts without
    words match nothing.

    Returns a row for each pair: doc_id, item_id, n_windows (of the question,
    found in the document), share (of all its windows) and verbatim (every
    value in some window is the question's own). Repeated rows count once.
    ``map_bytes`` is the size of a bit map of the questions' windows that spares
    most document windows the join, whatever the number of questions.
    """
    shared_dir(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
    asked = _template_windows(items, [*range(1, window + 1)], shortest=shortest).checkpoint()
    lengths = [r["length"] for r in asked.select("length").distinct().collect()]
    bits = asked.groupBy(F.expr(f"shiftrightunsigned(key, 3) % {map_bytes}").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(key & 7 as int))")).alias("bits")).toPandas()
    possible = np.zeros(map_bytes, np.uint8)
    possible[bits["byte"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    d, q = _template_windows(texts, sorted(lengths), possible).alias("d"), asked.alias("q")
    values = F.size(F.array_distinct(F.arrays_zip("d.slots", "q.slots")))
    agree = (values == F.size(F.array_distinct("d.slots"))) & (values == F.size(F.array_distinct("q.slots")))
    found = d.join(q, (F.col("d.key") == F.col("q.key")) & (F.col("d.length") == F.col("q.length")) & agree)
    pairs = found.groupBy(F.col("d.id").alias("doc_id"), F.col("q.id").alias("item_id")).agg(
        F.countDistinct("q.at").alias("n_windows"), F.max(F.col("d.slots") == F.col("q.slots")).alias("verbatim"))
    totals = asked.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("at").alias("n"))
    return pairs.join(totals, "item_id").select("doc_id", "item_id", "n_windows", (F.col("n_windows") / F.col("n")).alias("share"), "verbatim")
