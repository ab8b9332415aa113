"""Removing passages that occur earlier in the corpus, however long the documents are.

A passage counts as repeated from WINDOW_WORDS words on. Every window of that many words
has an anchor: the run of ANCHOR_WORDS words in it with the smallest hash. Neighbouring windows
mostly share theirs (winnowing), so a document has few anchors for its length. Two equal
windows have equal anchors at the same place, so documents are joined on anchors only.

Where an anchor occurs several times, matches are extended from it to both sides: the windows
that begin equally far before it are compared, each with the first one that equals it. A
passage that many documents hold thus gives one match for each of them, never all pairs.
Matches that touch or overlap make up one maximal repeat. Windows are compared by 64-bit
hashes; two different ones pass as equal with a probability of 1 in 2^64.

A passage that a large part of the corpus holds would bring all those documents together.
Repeats within one batch of documents are therefore settled before the shuffle, which
leaves at most one occurrence per batch.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import id_and_text, map_rows
from eventloom.llm.words import in_chunks, mix, run_codes, word_codes

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# Text read before repeats within it are settled; a longer document is a batch of its own.
BATCH_BYTES = 8 << 20
# The id under which rows without one are placed: before all others.
NO_ID = -(1 << 63)

_PARTS = "bucket int, doc_id long, data binary"
# One occurrence of an anchor, with its ``length`` windows; the first begins ``before`` words ahead of it.
_SEED = np.dtype([("anchor", "<u8"), ("doc_id", "<i8"), ("at", "<u4"), ("before", "u1"), ("length", "u1")])


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Per window of each text: its hash, its anchor's hash and first word, the text's index and its own first word."""
    codes, bounds = word_codes(texts)
    hashes = run_codes(codes, WINDOW_WORDS)
    anchors = run_codes(codes, ANCHOR_WORDS)
    at = np.arange(len(anchors))
    # The smallest (leftmost) of the anchors in each window, by ranges of growing width.
    width, span = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while width < span:
        step = min(width, span - width)
        left = anchors[:-step] <= anchors[step:]
        anchors, at = np.where(left, anchors[:-step], anchors[step:]), np.where(left, at[:-step], at[step:])
        width += step
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(hashes)]
    first = np.arange(len(hashes)) - bounds[text]
    whole = first + WINDOW_WORDS <= np.diff(bounds)[text]
    at = at[: len(hashes)] - bounds[text]
    return hashes[whole], anchors[: len(hashes)][whole], at[whole], text[whole], first[whole]


def repeats(hashes: np.ndarray, doc_ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which windows also start earlier: at a smaller doc_id, or before in the same document."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    several = np.zeros(len(hashes), bool)
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    among = np.flatnonzero(several)
    among = among[np.lexsort((firsts[among], doc_ids[among], hashes[among]))]
    new = np.ones(len(among), bool)
    new[1:] = hashes[among[1:]] != hashes[among[:-1]]
    least = among[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(among) else among
    later = (doc_ids[among] != doc_ids[least]) | (firsts[among] != firsts[least])
    result = np.zeros(len(hashes), bool)
    result[among[later]] = True
    return result


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that don't continue the one before; all columns must stay equal."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _marks(doc_ids: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Per document its runs of repeated windows, as (start, length) pairs of 32-bit integers."""
    if not len(firsts):
        return
    order = np.lexsort((firsts, doc_ids))
    doc_ids, firsts = doc_ids[order], firsts[order]
    at = _starts(doc_ids, firsts - np.arange(len(firsts)))
    pairs = np.column_stack([firsts[at], np.diff(np.append(at, len(firsts)))]).astype("<u4")
    docs = _starts(doc_ids[at])
    for start, end in zip(docs, [*docs[1:], len(at)], strict=True):
        yield int(doc_ids[at[start]]), pairs[start:end].tobytes()


def _seeds(anchors: np.ndarray, at: np.ndarray, doc_ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The occurrences of anchors behind windows in document order."""
    # Windows that were settled leave gaps.
    begin = _starts(doc_ids, at, firsts - np.arange(len(firsts)))
    seeds = np.empty(len(begin), _SEED)
    seeds["anchor"], seeds["doc_id"], seeds["at"] = anchors[begin], doc_ids[begin], at[begin]
    seeds["before"] = at[begin] - firsts[begin]
    seeds["length"] = np.diff(np.append(begin, len(firsts)))
    return seeds


def _extended(parts: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
    """The repeats around all anchors of a bucket that occur several times, as ``_marks``."""
    seeds, hashes = [], []
    for data in parts:
        end = 4 + int.from_bytes(data[:4], "little") * _SEED.itemsize
        seeds.append(np.frombuffer(data[4:end], _SEED))
        hashes.append(np.frombuffer(data[end:], np.uint64))
    seeds, hashes = np.concatenate(seeds), np.concatenate(hashes)
    _, anchor, times = np.unique(seeds["anchor"], return_inverse=True, return_counts=True)
    shared = times[anchor] > 1
    hashes = hashes[np.repeat(shared, seeds["length"])]
    seeds, anchor = seeds[shared], anchor[shared]
    lengths = seeds["length"].astype(np.int64)
    inside = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = np.repeat(seeds["before"].astype(np.int64), lengths) - inside
    firsts, doc_ids = np.repeat(seeds["at"].astype(np.int64), lengths) - before, np.repeat(seeds["doc_id"], lengths)
    # Windows meet only around the same anchor and equally far before it.
    place = (np.repeat(anchor, lengths) * WINDOW_WORDS + before).astype(np.uint64)
    again = repeats(hashes ^ mix(place), doc_ids, firsts)
    return _marks(doc_ids[again], firsts[again])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every row.

    A word is removed if it lies in a window of WINDOW_WORDS words that also starts earlier
    in the corpus: in a document of smaller id, or before in the same one. What is removed
    doesn't depend on other removals. Kept words are joined by one space. Null and empty texts have no
    words. Rows that repeat a doc_id are one place in the order: none is earlier than the other, and
    what is removed from one is removed from all at the same words. Null ids come first.
    """
    rows = id_and_text(docs, id_col, text_col).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.rdd.getNumPartitions())
    buckets = 4 * partitions

    def anchored(given):
        encoded = ((doc_id, text.encode()) for doc_id, text in given)
        for chunk in in_chunks(encoded, BATCH_BYTES):
            chunk.sort(key=lambda row: row[0])
            ids = np.array([doc_id for doc_id, _ in chunk], np.int64)
            hashes, anchors, at, text, firsts = windows_of([data for _, data in chunk])
            doc_ids = ids[text]
            known = repeats(hashes, doc_ids, firsts)
            for doc_id, marks in _marks(doc_ids[known], firsts[known]):
                yield -1 - doc_id % buckets, doc_id, marks  # settled: only passed on
            hashes, anchors, at, doc_ids, firsts = (c[~known] for c in (hashes, anchors, at, doc_ids, firsts))
            bucket = (anchors % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[b] : ends[b + 1]]
                seeds = _seeds(anchors[own], at[own], doc_ids[own], firsts[own])
                yield b, None, len(seeds).to_bytes(4, "little") + seeds.tobytes() + hashes[own].tobytes()

    def extended(given):
        for bucket, rows in groupby(given, lambda row: row[0]):
            yield from _extended(data for _, _, data in rows) if bucket >= 0 else (row[1:] for row in rows)

    def cleaned(given):
        for doc_id, text, marks in given:
            words = text.encode().split()
            n = len(words)
            if marks:
                pairs = np.frombuffer(b"".join(marks), "<u4").reshape(-1, 2).astype(np.int64)
                pairs = pairs[pairs[:, 0] < n]
                steps = np.bincount(pairs[:, 0], minlength=n + 1)[: n + 1]
                steps = steps - np.bincount(np.minimum(pairs.sum(1) + WINDOW_WORDS - 1, n), minlength=n + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:n] == 0).tolist()]
            yield None if doc_id == NO_ID else doc_id, n, n - len(words), b" ".join(words).decode()

    size = lambda row: len(row[-1])
    parts = map_rows(rows, anchored, _PARTS, size).repartition(partitions, "bucket").sortWithinPartitions("bucket")
    marks = map_rows(parts, extended, "doc_id long, data binary", size)
    by_doc = marks.groupBy("doc_id").agg(F.collect_list("data").alias("marks"))
    joined = rows.join(by_doc, "doc_id", "left").select("doc_id", "text", "marks")
    return map_rows(joined, cleaned, "doc_id long, n_words long, n_removed long, kept string", size)
