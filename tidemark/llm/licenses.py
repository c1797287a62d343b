"""Licence scan: canonical texts looked up by digest.

Texts that differ only in case, punctuation, line breaks, spelling variants or
the copyright line of their owner get the same digest, so one hash join with
the digests of known texts finds them, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.license_texts import known_texts

# Spellings that mean the same in a licence: each first form becomes the second.
EQUIVALENTS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
    "non infringement": "noninfringement", "copyright owner": "copyright holder", "organisation": "organization",
    "favour": "favor", "per cent": "percent", "http www": "https www", "redistributions": "redistribution",
}
# Where a licence's own sentence breaks before "copyright" or its item (c), one of these words follows, not an owner.
RUNNING_TEXT = r"""(?![\s"”,;.-]*(?:notices?|licen[sc]es?|licensed|holders?|owners?|laws?|treaty|interests?|rights?|statements?|disclaimers?""" \
    r"""|permission|patents?|on|the software|to|in|of|and|or|for|also|like|law|under|if|any|you|accompany|is|are|as|resulting)\b)"""
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:(?<=<)copyright|copyright{RUNNING_TEXT}|\(c\){RUNNING_TEXT}|©|all rights reserved)[^\n]*$"


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in canonical form, empty and copyright lines left out."""
    # Java's \s and $ would also end lines at other characters; only \n does here.
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for variant, form in EQUIVALENTS.items():
        out = F.replace(out, F.lit(variant), F.lit(form))
    return F.filter(F.transform(F.split(out, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _entire(lines: Column) -> Column:
    """The canonical lines as one text; variants of two words may have been parted by a line break."""
    out = F.array_join(lines, " ")
    for variant, form in EQUIVALENTS.items():
        if " " in variant:
            out = F.replace(out, F.lit(variant), F.lit(form))
    return out


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """One row (digest, license) for each distinct canonical text of ``texts`` (licence, text)."""
    rows = spark.createDataFrame(texts, "license string, text string")
    whole = _entire(canonical_lines(F.col("text")))
    return rows.select(_digest(whole).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Where the documents (doc_id, text) hold a known licence text or notice.

    Compares the entire text of each document, and each of its lines, with
    ``texts`` (licence, text; by default the built-in ones). Returns a row
    (doc_id, line, license) for each match: ``line`` is 0 for the entire text,
    else the line's number among those that are not empty in canonical form. A
    document of one line matches as an entire text only. Null and empty texts match nothing; a
    repeated document gives repeated rows; other columns are ignored.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    units = F.concat(F.array(_entire(F.col("lines"))), F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array()))
    found = lines.select("doc_id", F.posexplode(units).alias("line", "unit")).withColumn("digest", _digest(F.col("unit")))
    # The known texts are a fixed list, so their digests fit any executor.
    known = F.broadcast(known_digests(docs.sparkSession, texts or known_texts()))
    return found.join(known, "digest").select("doc_id", "line", "license")
