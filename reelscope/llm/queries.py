"""The corpus operators over the ``documents`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.fingerprints import fingerprint_edits
from reelscope.llm.language import identify_languages, learn_languages, learnable
from reelscope.llm.mixing import mix_amounts
from reelscope.llm.neighbours import nearest_neighbours
from reelscope.llm.packing import pack_documents
from reelscope.llm.passages import repeated_passages
from reelscope.llm.quality import learn_quality, score_quality
from reelscope.llm.repeats import remove_repeats
from reelscope.llm.resampling import resample
from reelscope.llm.search import search
from reelscope.llm.simhash import near_duplicates
from reelscope.llm.tokens import count_tokens, default_tokenizer
from reelscope.llm.toxicity import learn_toxicity, score_toxicity
from reelscope.llm.training import held_out


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit of its second half."""
    return fingerprint_edits(read(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by three-word SimHash, within three bits."""
    return near_duplicates(read(spark, folder, "documents"), words=3, distance=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times all words, by source weights 3, 1 and 2, takes of every document."""
    return mix_amounts(read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one, a row each."""
    found = repeated_passages(read(spark, folder, "documents"))
    return found.select(F.col("document.doc_id").alias("doc_id"), F.explode("passages").alias("passage")).select(
        "doc_id", "passage.*")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read(spark, folder, "documents"), default_tokenizer())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces go in training sequences of 2,048 tokens."""
    return pack_documents(read(spark, folder, "documents"), default_tokenizer())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, by a model that never saw the held-out third."""
    documents = read(spark, folder, "documents")
    model = learn_languages(learnable(documents))
    return identify_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model that never saw the held-out third."""
    documents = read(spark, folder, "documents")
    model = learn_toxicity(documents, read(spark, folder, "labels"))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return remove_repeats(read(spark, folder, "documents"), length=200).drop("kept")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark's texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), share=0.1, seed=2024)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, by a model that never saw the held-out fifth."""
    documents, unseen = read(spark, folder, "documents"), held_out(parts=5, part=0)
    model = learn_quality(documents, read(spark, folder, "labels").where(~unseen), metadata=("n_chars",))
    return score_quality(documents, model, metadata=("n_chars",)).select(
        "doc_id", unseen.alias("held_out"), "score", "predicted")
