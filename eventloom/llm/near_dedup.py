"""Near-duplicate documents by MinHash, with one hash function for the whole signature.

A document's set of shingles is hashed once; the range of hashes is cut into bins and the
smallest hash of each bin is a value of the signature. An empty bin takes the value of a full
one, picked by a random order that is the bin's own (optimal densification), so that similar
short documents agree as often as long ones. Bands of a few bins each form the keys of
buckets; two documents of 80 % similarity miss each other in all of them with a probability of
about 1 in 60,000.

Documents of equal sets are one node. What looks alike in a bucket is tied together by stars,
one edge for each document, never by all pairs. Everything that such edges connect is a region,
and only documents of one region can be linked. Each region is then settled on full sets: a
task holds a block of it and follows the links from document to document, so that a document
that is already reached is not compared again.

A region that is too large for one task is cut into blocks. Its most central documents belong to
every block and hold the blocks together. Documents that are still apart from the region's
largest group afterwards are compared with everything outside their own group, again block by
block. Tasks report groups, not pairs, so nothing grows with the square of a group.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import id_and_text, map_rows
from eventloom.llm.words import in_chunks, mix, run_codes, word_codes
from eventloom.operators.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_BINS = 28, 5
BINS = BANDS * BAND_BINS
# Bytes of the signature that estimate similarity within a bucket, and how many must agree.
SKETCH, LEAST_AGREED = 32, 15
# Documents of a bucket that are compared by their sketches; a larger bucket is tied together unseen.
MOST_COMPARED = 4096
# Documents and shingles that a task settles at a time, about, and documents that belong to every block.
BLOCK, BLOCK_SHINGLES = 1024, 4_000_000
CENTRAL = 16
# Rows of a table that is broadcast, at most.
MOST_BROADCAST = 200_000
BATCH_BYTES = 4 << 20

_ORDERS = mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1)).reshape(BINS, BINS)
_SIGNED = "doc_id long, n_shingles long, same binary, keys array<long>, s0 long, s1 long, s2 long, s3 long"


def shingle_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A to Z count as a to z.

    A text of fewer than ``n`` words has all its words as one shingle, one without words none.
    """
    codes, bounds = word_codes(texts, lower=True)
    runs = run_codes(codes, n)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= n:
            yield np.unique(runs[start : end - n + 1])
        else:
            yield run_codes(codes[start:end], end - start) + np.uint64(end - start) if end > start else codes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, empty bins filled from full ones."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    full = bins[first].astype(np.int64)
    values = np.zeros(BINS, np.uint64)
    values[full] = shingles[first]
    if len(full) < BINS:
        empty = np.setdiff1d(np.arange(BINS), full, assume_unique=True)
        values[empty] = values[full[_ORDERS[empty][:, full].argmin(1)]]
    return mix(values)


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_BINS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def signed_documents(rows: DataFrame, n: int) -> DataFrame:
    """Set size, a digest of the whole set, band keys and a sketch for each row."""

    def signed(given):
        encoded = ((doc_id, text.encode()) for doc_id, text in given)
        for chunk in in_chunks(encoded, BATCH_BYTES):
            for (doc_id, _), shingles in zip(chunk, shingle_sets([t for _, t in chunk], n), strict=True):
                if len(shingles) == 0:
                    yield doc_id, 0, None, None, 0, 0, 0, 0
                    continue
                values = signature(shingles)
                sketch = np.frombuffer(values[:SKETCH].astype(np.uint8).tobytes(), np.int64).tolist()
                same = blake2b(shingles.tobytes(), digest_size=16).digest()
                yield doc_id, len(shingles), same, band_keys(values).view(np.int64).tolist(), *sketch

    return map_rows(rows, signed, _SIGNED, lambda row: 8 * BANDS + 80)


def _tied(marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each document of a bucket the first one that it is tied to through documents that look alike."""
    tied = np.full(len(marks), -1)
    for first in range(len(marks)):
        if tied[first] >= 0:
            continue
        tied[first], waiting = first, [first]
        while waiting and (tied < 0).any():
            at = waiting.pop()
            left = np.flatnonzero(tied < 0)
            near = (marks[left] == marks[at]).sum(1) >= LEAST_AGREED
            near &= 100 * np.minimum(sizes[left], sizes[at]) >= PERCENT * np.maximum(sizes[left], sizes[at])
            tied[left[near]] = first
            waiting += left[near].tolist()
    return tied


def _bucket_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(``a``, ``b``): documents of a bucket with the one that stands for those they look like."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    key, doc, size, *sketch = (table.column(i).to_numpy() for i in range(7))
    order = np.argsort(key, kind="stable")
    key, doc, size = key[order], doc[order], size[order]
    marks = np.column_stack([s[order] for s in sketch]).view(np.uint8).reshape(-1, SKETCH)
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    ends = np.append(starts[1:], len(key))
    pairs = starts[ends - starts == 2]
    alike = (marks[pairs] == marks[pairs + 1]).sum(1) >= LEAST_AGREED
    alike &= 100 * np.minimum(size[pairs], size[pairs + 1]) >= PERCENT * np.maximum(size[pairs], size[pairs + 1])
    a, b = [doc[pairs[alike]]], [doc[pairs[alike] + 1]]
    for start, end in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist(), strict=True):
        a.append(doc[start + _tied(marks[start:end], size[start:end])])
        b.append(doc[start:end])
    a, b = np.concatenate(a), np.concatenate(b)
    yield pa.record_batch({"a": a[a != b], "b": b[a != b]})


def _join_few(many: DataFrame, few: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A join with a saved table that is broadcast only if it is small."""
    return many.join(F.broadcast(few) if few.count() <= MOST_BROADCAST else few, on, how)


def regions(chosen: DataFrame) -> DataFrame:
    """(``node``, ``component``) of all documents that may be linked with another one."""
    keyed = chosen.select(F.explode("keys").alias("key"), "doc_id", "n_shingles", "s0", "s1", "s2", "s3")
    crowds = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("a"))
    crowds = crowds.where(F.col("n") > MOST_COMPARED).select("key", "a").checkpoint()
    ties = "a long, b long"
    if crowds.isEmpty():
        tied = keyed.repartition("key").mapInArrow(_bucket_ties, ties)
    else:
        # A bucket too large for one task is tied together as it is.
        whole = _join_few(keyed, crowds, "key").select("a", F.col("doc_id").alias("b")).where("a != b")
        tied = _join_few(keyed, crowds, "key", "left_anti").repartition("key").mapInArrow(_bucket_ties, ties).unionByName(whole)
    return _components(tied.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def linked_groups(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """For each set the first one that links of PERCENT similarity lead to.

    Sets with the same ``known`` number belong together from the start.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].ravel()
    ends, owners = np.cumsum(sizes), np.repeat(np.arange(len(sets)), sizes)
    present = np.zeros(len(codes) + 1, bool)
    group = np.full(len(sets), -1)
    left_codes, left_owners, n_left = codes, owners, len(sets)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        waiting = np.flatnonzero(known == known[first]).tolist()
        group[waiting] = first
        while waiting and (open_sets := int((group < 0).sum())):
            if open_sets <= 0.7 * n_left:
                still = group[left_owners] < 0
                left_codes, left_owners, n_left = left_codes[still], left_owners[still], open_sets
            at = waiting.pop()
            own = codes[ends[at] - sizes[at] : ends[at]]
            present[own] = True
            shared = np.bincount(left_owners[present[left_codes]], minlength=len(sets))
            present[own] = False
            near = (group < 0) & (100 * shared >= PERCENT * (sizes + sizes[at] - shared))
            if near.any():
                new = np.flatnonzero((group < 0) & np.isin(known, known[near]))
                group[new] = first
                waiting += new.tolist()
    return group


def _settled(blocks: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """(``a``, ``b``, ``region``): groups ``a`` and ``b`` that full sets link, ``a`` the smallest of its block.

    ``blocks`` names the documents (``doc_id``) of each ``region`` and ``block`` with the ``own`` group
    that they are known to be in. Every group is also listed with itself.
    """

    def settled(given):
        for (region, _), block in groupby(given, key=lambda row: row[:2]):
            own, texts = [], []
            # Texts turn into hashes a few megabytes at a time.
            for chunk in in_chunks(((group, text.encode()) for _, _, group, text in block), BATCH_BYTES):
                own += [group for group, _ in chunk]
                texts += shingle_sets([text for _, text in chunk], n)
            own = np.array(own)
            found = linked_groups(texts, own)
            for first in np.unique(found):
                members = np.unique(own[found == first])
                yield from ((int(members[0]), group, region) for group in members.tolist())

    texts = _join_few(rows, blocks.checkpoint(), "doc_id").select("region", "block", "own", "text")
    return map_rows(texts.repartition("region", "block").sortWithinPartitions("region", "block"), settled, "a long, b long, region long")


def _parts(documents: str, shingles: str) -> str:
    """SQL for the number of blocks that keeps each within what a task holds."""
    return f"CAST(ceil(greatest({documents} / {BLOCK}, {shingles} / {BLOCK_SHINGLES})) AS long)"


def _central(members: DataFrame, chosen: DataFrame) -> DataFrame:
    """(``region``, ``doc_id``): the documents of each region whose buckets hold most others."""
    keyed = chosen.join(members.select("doc_id", "region"), "doc_id").select("region", "doc_id", F.explode("keys").alias("key"))
    crowd = keyed.groupBy("region", "key").agg(F.count(F.lit(1)).alias("n"))
    liked = keyed.join(crowd, ["region", "key"]).groupBy("region", "doc_id").agg(F.sum("n").alias("n"))
    place = F.expr("row_number() OVER (PARTITION BY region ORDER BY n DESC, doc_id)")
    return liked.withColumn("place", place).where(F.col("place") <= CENTRAL).select("region", "doc_id")


def _components(links: DataFrame) -> DataFrame:
    # Exploding keeps the number of partitions; a union of both directions would double it.
    both = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    return connected_components(None, links.select(F.inline(both)))


def _large_groups(members: DataFrame, chosen: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """(``node``, ``component``) of the documents of large regions.

    ``members`` has ``region``, ``parts``, ``doc_id`` and ``n_shingles``.
    """
    home = F.expr("array(pmod(xxhash64(doc_id), parts))")
    central = _central(members, chosen).withColumn("central", F.lit(True))
    everywhere = F.when(F.col("central"), F.expr("sequence(0L, parts - 1)")).otherwise(home)
    blocks = members.join(central, ["region", "doc_id"], "left").select("region", "doc_id", F.col("doc_id").alias("own"), F.explode(everywhere).alias("block"))
    groups = _components(_settled(blocks, rows, n).select("a", "b"))

    # What is outside the largest group of its region meets that group and all others.
    grouped = members.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("own")), "doc_id")
    sizes = grouped.groupBy("region", "own").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    largest = sizes.groupBy("region").agg(
        F.max_by("own", "n").alias("largest"), F.sum("n").alias("all_n"), F.sum("s").alias("all_s"), F.max(F.struct("n", "s")).alias("most")
    ).where("all_n > most.n").selectExpr(
        "region", "largest", f"{_parts('most.n', 'most.s')} AS inside", f"{_parts('(all_n - most.n)', '(all_s - most.s)')} AS outside"
    ).checkpoint()
    if largest.isEmpty():
        return groups
    meeting = f"""explode(CASE WHEN own = largest
        THEN transform(sequence(0L, outside - 1), o -> struct(pmod(xxhash64(doc_id), inside) AS one, -1 - o AS other))
        ELSE concat(
            transform(sequence(0L, inside - 1), i -> struct(i AS one, -1 - pmod(xxhash64(doc_id), outside) AS other)),
            transform(sequence(0L, outside - 1), o -> struct(
                -1 - least(o, pmod(xxhash64(doc_id), outside)) AS one, -1 - greatest(o, pmod(xxhash64(doc_id), outside)) AS other)))
        END) AS block"""
    crossing = _join_few(grouped, largest, "region").selectExpr("region", "doc_id", "own", meeting)
    merged = _components(_settled(crossing, rows, n).select("a", "b"))
    further = merged.select(F.col("node").alias("component"), F.col("component").alias("further"))
    return groups.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component"))


def linked_components(chosen: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """(``node``, ``component``): documents linked with others, and the smallest one that links lead to."""
    tied = regions(chosen)
    members = tied.join(chosen.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")), tied.node == chosen.doc_id).select(
        F.col("component").alias("region"), "doc_id", "n_shingles"
    ).checkpoint()
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    large = sizes.selectExpr("region", f"{_parts('n', 's')} AS parts").where("parts > 1").checkpoint()
    one_task = members if large.isEmpty() else _join_few(members, large, "region", "left_anti")
    blocks = one_task.select("region", "doc_id", F.col("doc_id").alias("own"), F.lit(0).cast("long").alias("block"))
    groups = _settled(blocks, rows, n).select(F.col("b").alias("node"), F.col("a").alias("component"))
    if large.isEmpty():
        return groups
    return groups.unionByName(_large_groups(_join_few(members, large, "region").checkpoint(), chosen, rows, n))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked when their sets of ``shingle_words``-word shingles share PERCENT of
    their union; a component is all that links reach and its smallest doc_id is kept. A null or empty
    text has no shingles and is linked with nothing. A row without a doc_id is in no component and
    kept. Rows that repeat a doc_id are one document if they have the same text; with different texts
    each is compared, and the component of one is the component of all.
    """
    rows = id_and_text(docs, id_col, text_col)
    signed = signed_documents(rows, shingle_words).checkpoint()
    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Equal sets are one node, named by the smallest id.
    nodes = named.groupBy("same").agg(F.min("doc_id").alias("node"))
    chosen = named.join(nodes.select("same", F.col("node").alias("doc_id")), ["same", "doc_id"]).dropDuplicates(["same"])
    groups = linked_components(chosen, rows, shingle_words)
    placed = nodes.join(groups, "node", "left").select("same", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(placed, "same", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
