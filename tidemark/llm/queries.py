"""The corpus operators applied to whole landed tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, language, licenses, mixing, neighbours, packing, repeats, resampling, search,
                          sharding, similarity, warc)
from tidemark.sinks.files import stored
from tidemark.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list the records as read back."""
    manifest = warc.archive_pages(spark, _table(spark, data_dir, "pages"))
    return warc.read_archives(manifest, with_payload=False).drop("url", "payload")


def _held_out(folds: int) -> Column:
    """True for the documents that no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 2, F.lit(False))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices among all documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(~_held_out(4)))
    found = docs.select("doc_id", _held_out(4).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024."""
    return packing.pack(packing.tokenized_pieces(_table(spark, data_dir, "documents"), 1024), 1024)


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share four fifths of their five-word shingles."""
    return similarity.similar_groups(_table(spark, data_dir, "documents"), percent=80, size=5)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions in all documents, also with other numbers, names or units."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), length=50)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix takes each document, with as many words in all as there are, shared out among the sources by weight."""
    docs = _table(spark, data_dir, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = stored(docs.select("doc_id", F.array("source").alias("sources"), size.alias("size")), "mix")
    sizes = docs.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("source_size"))
    targets = stored(mixing.capped_targets(sizes, weights=[5, 2, 1], most=3), "mix")
    taken = mixing.mix(docs, targets, most=3).alias("m").join(targets.alias("t"), F.col("sources")[0].eqNullSafe(F.col("source")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return search.search(search.build_index(_table(spark, data_dir, "documents")), _table(spark, data_dir, "benchmark"), k=10)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words look like the benchmark's."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
