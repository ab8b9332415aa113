"""Exact duplicates by sorting documents by content.

Spark samples the content keys, cuts their range into partitions of even size and sorts
each one, on disk where memory doesn't suffice. Equal texts then lie next to each other and
a window over the sorted rows compares neighbours in full.

A text that fills a partition's share of all rows by itself would make that partition
grow with the corpus. There are at most as many such texts as partitions; their rows are
counted before any shuffle and take their result from that small table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.texts import id_and_text

# Texts repeated less often than this are never set apart.
LEAST_HOT_ROWS = 1000


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its group of equal texts.

    Texts are equal when all their bytes are; null counts as empty. The largest doc_id of a
    group is kept. Rows that repeat it are all marked as kept; in a group without any
    doc_id no row is lost either: keep_id is null and all are kept.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(LEAST_HOT_ROWS, docs.count() // partitions)
    # At most ``partitions`` rows, whatever the corpus holds.
    hot = F.broadcast(
        rows.groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > share)
    )
    same = Window.partitionBy("head", "mix", "text")
    # The first characters and a hash order texts by content without long keys in the sample.
    sorted_runs = (
        rows.join(hot, "text_sha256", "left_anti")
        .withColumns({"head": F.substring("text", 1, 16), "mix": F.xxhash64("text")})
        .repartitionByRange("head", "mix")
        .withColumns({"keep_id": F.max("doc_id").over(same), "group_size": F.count(F.lit(1)).over(same)})
    )
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    found = sorted_runs.select(columns).unionByName(rows.join(hot, "text_sha256").select(columns))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
