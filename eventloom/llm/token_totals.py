"""Running totals of documents and tokens, kept up to date by signed changes.

Counting a corpus anew after every change would read all of it. Here each batch of changes
adds its signed sums by source, language and tokenizer version, and the totals are the sum
over all batches. A batch is committed by one row in a log, so a batch that failed halfway
doesn't count and one that is sent again changes nothing.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.encode import encoder_of
from eventloom.llm.texts import map_rows, text_or_empty
from eventloom.sources.tables import read_optional

KEYS = ["source", "lang", "tokenizer"]
_COUNTS = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
_SUMS = "source string, lang string, tokenizer string, n_docs long, n_tokens long, attempt string"
_LOG = "batch_id string, attempt string"


def count_tokens(docs: DataFrame, tokenizer: bytes, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the version) and ``n_tokens`` per row.

    A null or empty text has 0 tokens; null sources and languages stay null.
    """

    def rows(given):
        encoder = encoder_of(tokenizer)
        for doc_id, source, lang, text in given:
            yield doc_id, source, lang, version, len(encoder.encode(text)) // 4

    columns = [F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string")]
    return map_rows(docs.select(*columns, text_or_empty("text").alias("text")), rows, _COUNTS)


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts``."""
    return counts.select(*KEYS, F.lit(1).alias("docs"), F.col("n_tokens").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take away documents, given the counts they were added with."""
    return counts.select(*KEYS, F.lit(-1).alias("docs"), (-F.col("n_tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts of documents, whose source or language may differ."""
    return deleted(before).unionByName(inserted(after))


def commit_batch(changes: DataFrame, path: str, batch_id: str) -> bool:
    """Adds a batch of changes to the totals at ``path``; False if it was there already.

    The sums are written first; the row in the log then makes them count. Should two
    writers commit the same batch at once, readers take one of the two.
    """
    spark = changes.sparkSession
    if not _log(spark, path).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*KEYS).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
    sums.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{path}/sums")
    spark.createDataFrame([(batch_id, attempt)], _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return True


def _log(spark: SparkSession, path: str) -> DataFrame:
    log = read_optional(spark, f"{path}/log", _parsed(spark, _LOG))
    return spark.createDataFrame([], _LOG) if log is None else log


def _parsed(spark: SparkSession, schema: str):
    return spark.createDataFrame([], schema).schema


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``n_docs`` and ``n_tokens`` over all committed batches.

    Groups whose documents are all gone are left out; without a batch there are no rows.
    """
    sums = read_optional(spark, f"{path}/sums", _parsed(spark, _SUMS))
    sums = spark.createDataFrame([], _SUMS) if sums is None else sums
    valid = _log(spark, path).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    totals = sums.join(valid, "attempt", "left_semi").groupBy(*KEYS)
    return totals.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs != 0")
