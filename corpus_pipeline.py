"""From raw documents to packed training sequences, a stage at a time.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, packing, repeats, similarity
from tidemark.session import new_output_dir
from tidemark.sources.tables import table_path


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language, with the language found where none was given.

    Texts that are null or have no letter go. If no document has a language, the
    rest stay as they are.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.identify(F.col("text"), model)["lang_pred"])
    found = found.where(F.col("_found") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    A doc_id that stands in several rows is one document, of which one row stays;
    rows without a doc_id all stay.
    """
    groups = similarity.similar_groups(docs.select("doc_id", "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    same_id = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), "text")
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_row", F.row_number().over(same_id)).where(F.col("_row") == 1)
    return kept.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; a document with no letter left goes.

    Only texts that lose something are replaced, and their n_chars with them.
    """
    left = repeats.remove_repeats(docs.select("doc_id", "text"), with_text=True).where(F.col("n_removed") > 0)
    left = left.select("doc_id", F.col("text").alias("_left")).dropDuplicates(["doc_id"])
    new = docs.join(left.hint("merge"), "doc_id", "left")  # texts are no side to broadcast
    new = new.where(F.col("_left").isNull() | F.col("_left").rlike(r"\p{L}"))
    changed = {"text": F.coalesce("_left", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_left").isNull(), F.col("n_chars")).otherwise(F.length("_left")).cast(docs.schema["n_chars"].dataType)
    return new.withColumns(changed).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontamination.find_benchmark_items(docs.select("doc_id", "text"), benchmark)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1024."""
    return packing.pack(packing.tokenized_pieces(docs.select("doc_id", "text"), 1024), 1024)


STAGES = [
    ("language", identified_language),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("decontamination", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is kept as Parquet in one new folder."""
    folder = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
