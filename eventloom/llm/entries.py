"""The operators over a folder of tables, each as ``(spark, tables_dir) -> DataFrame``.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import (
    bpe,
    collocations,
    decontaminate,
    encode,
    exact_dedup,
    language_id,
    near_dedup,
    secrets,
    substring_dedup,
    token_files,
    toxicity,
)
from eventloom.llm.texts import read_documents
from eventloom.plans.workspace import new_run_dir

END_OF_DOCUMENT = 2
TOXIC_FROM = 0.7


def tokenizer_file(spark: SparkSession, name: str) -> bytes:
    return bpe.read_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by known form and the spans of all findings."""
    return secrets.find_secrets(read_documents(spark, tables_dir))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the corpus's token file, and a checksum of its ids."""
    path = f"{new_run_dir(spark, 'token-file')}/tokens"
    tokenizer = tokenizer_file(spark, "byte_bpe_50k.json")
    token_files.write_token_file(read_documents(spark, tables_dir), path, tokenizer, END_OF_DOCUMENT)
    documents = token_files.read_token_file(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer_file(spark, "byte_bpe_multi_50k.tiktoken")
    return encode.round_trip(read_documents(spark, tables_dir), tokenizer).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document, from a model that a third of the labels is kept from."""
    docs = read_documents(spark, tables_dir)
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, docs, tables_dir))
    return scores.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return toxicity.learn_toxicity(docs, labels.where(~_held_out()))


def _held_out():
    """A fixed third of the ids, which no label is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that is kept of all documents of the same text."""
    return exact_dedup.exact_duplicates(read_documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and how much of it they hold."""
    return decontaminate.leaked_items(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the group of documents that share most of their four-word shingles."""
    return near_dedup.near_duplicates(read_documents(spark, tables_dir), shingle_words=4)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages that occur earlier are removed."""
    cleaned = substring_dedup.remove_repeats(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from a model that a fifth of the documents is kept from."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def typical_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together, with the counts behind their scores."""
    return collocations.collocations(read_documents(spark, tables_dir))
