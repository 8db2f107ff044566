"""Turn a table of documents into packed training sequences.

Each stage reads what the one before it wrote: drop texts in no known language,
keep one of each group of near-duplicates, cut passages that another document
has, mix the sources to their target weights, and pack the tokens.

Every stage takes null and empty texts, repeated rows, empty tables and columns
beside those of ``documents``, which it passes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.language import identify_languages, learn_languages, learnable
from reelscope.llm.mixing import mix_documents
from reelscope.llm.packing import pack_documents
from reelscope.llm.passages import repeated_passages
from reelscope.llm.simhash import near_duplicates
from reelscope.llm.textbatch import small_batches
from reelscope.llm.tokens import default_tokenizer
from reelscope.session import fresh_dir

#: A text stays if one language has at least this share of its letters.
LEAST_SHARE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mainly in one language; those without any letter go, as do null and empty texts."""
    small_batches(spark)
    found = identify_languages(docs, learn_languages(learnable(docs)), carry=True)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SHARE)).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash group, and no text twice.

    Rows that repeat an id, or have none, stay only if no row before them has their text.
    """
    small_batches(spark)
    others = near_duplicates(docs, words=3, distance=3).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").withColumn("_text", F.sha2(F.coalesce("text", F.lit("")), 256))
    same = Window.partitionBy("_text").orderBy(F.asc_nulls_last("doc_id"))
    return kept.withColumn("_place", F.row_number().over(same)).where("_place = 1").select(*docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words or more that another one keeps; emptied documents go."""
    small_batches(spark)
    found = repeated_passages(docs).where(F.col("passages").isNull() | (F.trim("kept") != ""))
    changed = {"text": F.col("kept"), "n_chars": F.when(
        F.col("passages").isNull(), F.col("document.n_chars")).otherwise(F.length("kept"))}
    return found.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the sources' target weights; some twice, some not at all."""
    small_batches(spark)
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    small_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("substring dedup", without_shared_passages),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
