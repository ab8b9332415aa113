"""Phrases whose words occur together more often than their parts would by chance.

Every word starts a window of up to five words of its piece of text. A task sorts the windows
of a few megabytes and builds their count automaton: an acyclic automaton with the windows as
paths, shared beginnings stored once, and how often each path ends. The number of times a
phrase occurs is the weight of all paths that begin with it, so one automaton counts phrases
of every length.

Automata are cut at common border windows into ranges, and a task joins all automata of one
range and adds their weights. Only phrases that a border window begins with can lie in two
ranges; ranges report their first and last path in any case and the sums are added at the end.
A very frequent word is therefore spread over many ranges. Rare phrases never leave a range.

Candidates are composed with the counts of their parts by joining on the part.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import text_or_empty

LONGEST, LEAST_COUNT, BEST = 5, 100, 2000
UNKNOWN = "und"
# Text that one automaton is built from, and text whose windows one range holds, in bytes.
AUTOMATON_BYTES, RANGE_BYTES = 8 << 20, 16 << 20
# Documents, and windows of each, that the borders between ranges are chosen from, about.
SAMPLED_DOCUMENTS, SAMPLED_WINDOWS = 20_000, 16
MOST_RANGES = 50_000

_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_GAP = _BREAK | np.isin(np.arange(256), [0x20, 0x09])


def words_in_pieces(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words, A to Z read as a to z, and for each the number of the piece that it stands in."""
    data = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    gap = _GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts = edges[::2].copy()
    offsets = np.append(0, np.cumsum(edges[1::2] - starts))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])
    del edges, gap, offsets
    return words.dictionary_encode(), np.searchsorted(np.flatnonzero(_BREAK[data]), starts, side="right").astype(np.int32)


def _ranked(words: pa.DictionaryArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order and the place in it, from 1, of each word."""
    order = pc.sort_indices(words.dictionary).to_numpy()
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(1, len(order) + 1)
    return words.dictionary.take(pa.array(order)), places[words.indices.to_numpy()]


def _sorted_sums(windows: np.ndarray, weights: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order with the sums of their weights."""
    bits = max(1, n_words.bit_length())
    keys = []
    for at in range(0, LONGEST, 63 // bits):
        key = np.zeros(len(windows), np.int64)
        for column in windows.T[at : at + 63 // bits]:
            key = (key << bits) | column
        keys.append(key)
    order = np.lexsort(keys[::-1])
    windows, weights = windows[order], weights[order]
    starts = np.flatnonzero(np.append(True, (windows[1:] != windows[:-1]).any(1))) if len(windows) else order
    return windows[starts], np.add.reduceat(weights, starts) if len(starts) else weights


class CountAutomaton(NamedTuple):
    """``windows`` hold places in ``words`` (from 1, 0 after the last word), in order, without repeats."""

    words: pa.Array
    windows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "CountAutomaton":
        words, pieces = words_in_pieces(texts)
        words, places = _ranked(words)
        windows = np.zeros((len(places), LONGEST), np.int32)
        windows[:, 0] = places
        for ahead in range(1, min(LONGEST, len(places))):
            windows[:-ahead, ahead] = np.where(pieces[ahead:] == pieces[:-ahead], places[ahead:], 0)
        return cls(words, *_sorted_sums(windows, np.ones(len(places), np.int64), len(words)))

    @classmethod
    def union(cls, automata: list["CountAutomaton"]) -> "CountAutomaton":
        """All paths of the automata, weights of equal ones added."""
        words, places = _ranked(pa.concat_arrays([a.words for a in automata]).dictionary_encode())
        renamed, at = [], 0
        for automaton in automata:
            own = np.append(np.int32(0), places[at : at + len(automaton.words)])
            renamed.append(own[automaton.windows])
            at += len(automaton.words)
        return cls(words, *_sorted_sums(np.concatenate(renamed), np.concatenate([a.weights for a in automata]), len(words)))

    def place(self, window: list[bytes]) -> int:
        """How many paths come before the window."""
        low, high = 0, len(self.windows)
        for column, word in enumerate([*window, b""][:LONGEST]):
            before = pc.sum(pc.less(self.words, pa.scalar(word, self.words.type))).as_py() or 0
            known = before < len(self.words) and self.words[before].as_py() == word
            own = self.windows[low:high, column]
            least = 0 if word == b"" else before + 1
            low, high = low + np.searchsorted(own, least), low + np.searchsorted(own, least + 1 if known else least)
            if low == high:
                break
        return int(low)

    def part(self, start: int, end: int) -> "CountAutomaton":
        used, windows = np.unique(self.windows[start:end], return_inverse=True)
        windows = windows.reshape(-1, LONGEST).astype(np.int32)
        if used[0] == 0:
            used = used[1:]
        else:
            windows += 1
        return CountAutomaton(self.words.take(pa.array(used - 1)), windows, self.weights[start:end])

    def packed(self) -> bytes:
        """The automaton's arcs: how much of its path each window shares with the last one, then what is new."""
        changed = np.append(np.ones((1, LONGEST), bool), self.windows[1:] != self.windows[:-1], 0)
        shared = changed.argmax(1).astype(np.uint8)
        columns = {"shared": pa.array(shared), "weight": pa.array(self.weights)}
        arcs = {f"arcs{i}": pa.array(self.windows[shared <= i, i]) for i in range(LONGEST)}
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        table = pa.table({name: _as_row(values) for name, values in (columns | arcs | {"words": self.words}).items()})
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()

    @classmethod
    def unpacked(cls, data: bytes) -> "CountAutomaton":
        row = pa.ipc.open_stream(data).read_next_batch()
        column = lambda name: row.column(name).flatten()
        shared = column("shared").to_numpy()
        windows = np.empty((len(shared), LONGEST), np.int32)
        for i in range(LONGEST):
            windows[:, i] = column(f"arcs{i}").to_numpy()[np.cumsum(shared <= i) - 1]
        return cls(column("words"), windows, column("weight").to_numpy())

    def phrases(self, least: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Phrases of each length with their weights: those of ``least`` or more, the first and the last."""
        new = np.append(True, np.zeros(len(self.windows) - 1, bool))
        for size in range(1, LONGEST + 1):
            column = self.windows[:, size - 1]
            new[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(new)
            weights = np.add.reduceat(self.weights, starts)
            wanted = weights >= least
            wanted[[0, -1]] = True
            wanted &= column[starts] > 0
            rows = self.windows[starts[wanted], :size] - 1
            words = [self.words.take(pa.array(part)) for part in rows.T]
            yield pc.binary_join_element_wise(*words, pa.scalar(b" ", self.words.type)), weights[wanted]


def _as_row(values: pa.Array) -> pa.Array:
    """One row that holds all the values."""
    return pa.LargeListArray.from_arrays(pa.array([0, len(values)], pa.int64()), values)


def _borders(texts: DataFrame) -> list[tuple[str, list[bytes]]]:
    """Windows (language and words) between ranges of about equal text, from a sample of all texts."""
    total = texts.count()
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, total))

    def windows(batches):
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                own = CountAutomaton.of([text])
                # Spread over the text's windows in order, so that frequent ones come up more often.
                places = np.linspace(0, own.weights.sum() - 1, SAMPLED_WINDOWS) if len(own.windows) else []
                rows = np.unique(np.searchsorted(np.cumsum(own.weights), places, side="right"))
                picked = [[own.words[i - 1].as_py()[:64] for i in own.windows[r].tolist() if i] for r in rows.tolist()]
                schema = pa.schema([("lang", pa.string()), ("size", pa.int64()), ("windows", pa.list_(pa.list_(pa.binary())))])
                yield pa.record_batch([[lang], [len(text)], [picked]], schema=schema)

    sample = texts.sample(share, seed=1).mapInArrow(windows, "lang string, size long, windows array<array<binary>>").collect()
    size = sum(r.size for r in sample) / share
    ranges = int(min(MOST_RANGES, size / RANGE_BYTES))
    # A window stands for the bytes of its text, so long texts count for more.
    points = sorted((r.lang, [bytes(w) for w in window], r.size / len(r.windows)) for r in sample for window in r.windows)
    reached = np.cumsum([p[2] for p in points])
    places = np.searchsorted(reached, np.arange(1, ranges) * (size * share / ranges)) if ranges > 1 else []
    return [points[i][:2] for i in np.unique(np.minimum(places, len(points) - 1)).tolist()] if points else []


def _counted(borders: list[tuple[str, list[bytes]]]):
    """Automata of the texts, cut at the borders."""

    def parts(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        whole = CountAutomaton.of(texts)
        first = sum(b[0] < lang for b in borders)
        cuts = [0, *(whole.place(b[1]) for b in borders if b[0] == lang), len(whole.windows)]
        for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if start < end:
                row = [[lang], [first + i], [whole.part(start, end).packed()]]
                yield pa.record_batch(row, schema=pa.schema([("lang", pa.string()), ("range", pa.int32()), ("automaton", pa.binary())]))

    def counted(batches):
        held, sizes = {}, {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                if sum(sizes.values()) >= AUTOMATON_BYTES:
                    longest = max(sizes, key=sizes.get)
                    del sizes[longest]
                    yield from parts(longest, held.pop(longest))
        for lang, texts in held.items():
            yield from parts(lang, texts)

    return counted


def _phrases_of_range(least: int):
    """(``lang``, ``phrase``, ``n``) of a range; the phrase is null where ``n`` counts all words."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])

    def joined(table: pa.Table) -> pa.Table:
        whole = CountAutomaton.union([CountAutomaton.unpacked(a.as_py()) for a in table.column("automaton")])
        lang = table.column("lang")[0]
        found = [pa.table([[lang.as_py()], [None], [0], [int(whole.weights.sum())]], schema=schema)]
        for size, (phrases, weights) in enumerate(whole.phrases(least), 1):
            columns = [pa.repeat(lang, len(phrases)), phrases.cast(pa.large_string()).cast(pa.string()), pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), pa.array(weights)]
            found.append(pa.table(columns, schema=schema))
        return pa.concat_tables(found)

    return joined


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """(``lang``, ``phrase``, ``words``, ``n``): phrases of up to LONGEST words that occur ``least`` times or more.

    The row of a language whose phrase is null counts all its words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), text_or_empty(text_col).cast("binary").alias("text"))
    automata = texts.mapInArrow(_counted(_borders(texts)), "lang string, range int, automaton binary")
    ranges = automata.groupBy("lang", "range").applyInArrow(_phrases_of_range(least), "lang string, phrase string, words int, n long")
    return ranges.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``n`` all words of the language; ``l`` and ``r`` count the two parts
    at the cut where 1000 * a * n / (l * r) is lowest, which is the score. Phrases that hardly
    occur outside a longer one are left out. Null languages are ``und``, null texts empty;
    repeated rows count each time. Equal scores go by ``a``, then by the phrase.
    """
    counts = phrase_counts(docs, text_col, lang_col, least).checkpoint()
    words = counts.where("phrase IS NULL").select("lang", F.col("n").alias("n"))
    known = counts.where("phrase IS NOT NULL").select("lang", "phrase", "words", F.col("n").alias("a"))
    candidates = known.where("words > 1").withColumn("split", F.split("phrase", " "))

    # A phrase inside a longer one that is as frequent also lies in one that is a word longer.
    inside = [F.array_join(F.slice("split", start, F.col("words") - 1), " ") for start in (1, 2)]
    longer = candidates.where("words > 2").select("lang", "a", F.explode(F.array(*inside)).alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("of_longer"))
    kept = candidates.join(covered, ["lang", "phrase"], "left").where("of_longer IS NULL OR of_longer < a")

    cut = F.explode(F.expr("sequence(1, words - 1)"))
    cuts = kept.select("lang", "phrase", "split", "words", "a", cut.alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.expr("slice(split, 1, k)"), " ").alias("first"),
        F.array_join(F.expr("slice(split, k + 1, words - k)"), " ").alias("rest"),
    )
    first = known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = "CAST({} AS DECIMAL(38, 0))"
    score = f"{exact.format('1000')} * a * n div ({exact.format('l')} * r)"
    scored = (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(words, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(F.expr(score).alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)")
    return scored.withColumn("rank", rank).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
