"""Benchmark items that leaked into documents.

An item counts as leaked into a document that holds at least ``PERCENT`` % of the item's
shingles. Items are short and documents long, so the resemblance of the two whole sets says
nothing; what matters is containment. The MinHash sketch of an item is its few shingles of
smallest hash. How many depends on the item's size: one more than the number of shingles
that may be missing, so every document that contains enough of the item holds at least
one of them. Items are partitioned by size to share that number.

Documents are searched for sketches only, which yields pairs of a document and an item. The
exact share is then counted for these pairs, from the texts of their documents alone.

Everything is DataFrame functions; shingles are rows only between the scan and a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.texts import text_or_empty

SHINGLE_WORDS = 5
PERCENT = 80
# Tables of up to this many rows of two numbers are sent to every executor; larger ones are shuffled.
MOST_BROADCAST_ROWS = 2_000_000


def _words(df: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """``name`` and the lower-cased ``words`` of each row with an id; signs between words don't count."""
    rows = df.select(F.col(id_col).cast("long").alias(name), text_or_empty(text_col).alias("text"))
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return rows.where(F.col(name).isNotNull()).select(name, words.alias("words"))


def _runs(width: int) -> Column:
    """A hash for each run of ``width`` words; null if there are fewer."""
    starts = F.sequence(F.lit(1), F.size("words") - (width - 1))
    run = lambda i: F.xxhash64(*[F.element_at("words", (i + k).cast("int")) for k in range(width)])
    # Exploding null gives no row; a filter on the size would make Spark split every text twice.
    return F.when(F.size("words") >= width, F.transform(starts, run))


def sketched_items(benchmark: DataFrame) -> DataFrame:
    """One row per ``item_id`` and ``shingle``, with its ``width``, ``n_shingles`` and whether it is in the item's sketch."""
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width")
    widest = F.coalesce(*[_runs(n) for n in range(SHINGLE_WORDS, 0, -1)])
    shingles = _words(benchmark, "item_id", "text", "item_id").select("item_id", width, F.explode(widest).alias("shingle"))
    of_item = Window.partitionBy("item_id")
    sized = shingles.distinct().withColumns(
        {"n_shingles": F.count(F.lit(1)).over(of_item), "rank": F.row_number().over(of_item.orderBy("shingle"))}
    )
    # The largest item of a size class has fewer than 2^(class+1) shingles.
    size_class = F.floor(F.log2("n_shingles"))
    may_lack = F.floor((100 - PERCENT) * F.pow(F.lit(2.0), size_class + 1) / 100)
    return sized.withColumn("sketched", F.col("rank") <= may_lack + 1).drop("rank")


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` and ``containment`` of each leak.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than SHINGLE_WORDS words is a
    single shingle: documents that hold all of it in a row match. Texts without words, null
    among them, match nothing; rows with a null id are left out. Rows that repeat an id
    count as one text. Clean documents don't appear.
    """
    items = sketched_items(benchmark).checkpoint()
    widths = sorted(row.width for row in items.select("width").distinct().collect()) or [SHINGLE_WORDS]
    in_items = _sent(items)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))

    def shingles(of: DataFrame) -> DataFrame:
        runs = [_runs(width) for width in widths]
        if len(runs) > 1:  # a text may have enough words for some widths only
            runs = [F.coalesce(run, F.array().cast("array<bigint>")) for run in runs]
        return _words(of, "doc_id", "text", "doc_id").select("doc_id", F.explode(F.concat(*runs)).alias("shingle"))

    candidates = (
        shingles(texts)
        .join(in_items(items.where("sketched").select("shingle", "item_id")), "shingle")
        .select("doc_id", "item_id")
        .distinct()
        .checkpoint()
    )
    found = _sent(candidates)
    suspects = texts.join(found(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    shared = (
        shingles(suspects)
        .join(in_items(items.select("shingle", "item_id", "n_shingles")), "shingle")
        .join(found(candidates), ["doc_id", "item_id"], "left_semi")
        .distinct()
    )
    return (
        shared.groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count(F.lit(1)).alias("n_shared"))
        .where(100 * F.col("n_shared") >= PERCENT * F.col("n_shingles"))
        .select("doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
    )


def _sent(table: DataFrame):
    """How parts of ``table`` take part in a join: broadcast if it has few rows."""
    return F.broadcast if table.count() <= MOST_BROADCAST_ROWS else (lambda df: df)
