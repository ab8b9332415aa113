"""From raw documents to a clean, tokenized corpus.

Each stage takes what the one before it kept, and its decisions take effect: rejected
documents are gone. All stages but the last return documents with all their columns. A
stage's documents must be read from files, as they are when the stages run one after another.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import decontaminate, encode, entries, exact_dedup, near_dedup, toxicity
from eventloom.llm.texts import read_documents
from eventloom.plans.workspace import new_run_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the number's column.

    Decisions are joined on it, so rows without a doc_id and rows that share one are judged
    one by one. It comes from the row's place in its file and is the same whenever that is read.
    """
    number = "row".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any other name
    return docs.withColumn(number, F.xxhash64("_metadata.file_path", "_metadata.row_index")), number


def _without(docs: DataFrame, number: str, rejected: DataFrame) -> DataFrame:
    rejected = rejected.select(F.col("doc_id").alias(number)).distinct()
    return docs.join(rejected, number, "left_anti").drop(number)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = entries.toxicity_model(spark, docs, tables_dir)
    docs, number = _numbered(docs)
    scores = toxicity.score_toxicity(docs, model, id_col=number)
    return _without(docs, number, scores.where(F.col("score") >= entries.TOXIC_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text; a null text equals an empty one."""
    docs, number = _numbered(docs)
    return _without(docs, number, exact_dedup.exact_duplicates(docs, id_col=number).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    docs, number = _numbered(docs)
    return _without(docs, number, near_dedup.near_duplicates(docs, id_col=number).where("NOT kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = entries.read_benchmark(spark, tables_dir)
    docs, number = _numbered(docs)
    return _without(docs, number, decontaminate.leaked_items(docs, benchmark, id_col=number))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    tokenizer = entries.tokenizer_file(spark, "byte_bpe_multi_50k.tiktoken")
    return encode.round_trip(docs, tokenizer).select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result over ``documents``; each stage's output is written and read again."""
    folder, docs = new_run_dir(spark, "corpus"), read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
