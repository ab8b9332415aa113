"""Spelling variants: rare words grouped with the frequent word that is one letter away.

A word is a point whose coordinates say how often each letter occurs in it. One inserted,
deleted or replaced letter moves the point by at most two steps, so the words near a given
one lie in a small box around it. The points of each word length form a k-d tree. Its top,
whose planes come from a bounded sample, deals the words to tasks; a word also visits every
cell that its box touches. Inside a cell the tree goes on down to a few words a leaf, and only
there are letters compared in their order. The sample decides how even the cells are, never
which pairs are found.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import text_or_empty

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 6, 5
# A word's form has at least this many times its occurrences.
MORE_FREQUENT = 5
# Words of one length that a cell of the tree's top holds, about, and those of a leaf.
CELL_WORDS, LEAF_WORDS = 20_000, 48
# Words that the planes of the tree's top are chosen from, about.
SAMPLED_WORDS = 200_000
# Distances computed at a time.
AT_ONCE = 1 << 20

# Letters other than a to z share six coordinates, which only brings words closer together.
_COORDINATE = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)], np.int64)
_DIMENSIONS = 32


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(``word``, ``n``): the maximal runs of letters in all texts, A to Z read as a to z."""
    lowered = F.translate(text_or_empty(text_col), ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTER_RUN), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """The points of words of one length, given as rows of letters; counts over 127 read as 127."""
    rows = np.repeat(np.arange(len(letters)) * _DIMENSIONS, letters.shape[1])
    counts = np.bincount(rows + _COORDINATE[letters.ravel()], minlength=len(letters) * _DIMENSIONS)
    return np.minimum(counts, 127).astype(np.int8).reshape(-1, _DIMENSIONS)


def _halves(points: np.ndarray) -> tuple[int, int] | None:
    """The plane (coordinate, last value on the lower side) that parts the points most evenly."""
    low, high = points.min(0), points.max(0)
    if (low == high).all():
        return None
    widest = int(points.var(0).argmax())
    column = np.sort(points[:, widest])
    middle = int(column[len(column) // 2])
    return widest, middle if middle < column[-1] else middle - 1


class Cell(NamedTuple):
    number: int
    low: np.ndarray
    high: np.ndarray


def cells_of(points: np.ndarray, share: float) -> list[Cell]:
    """Boxes that cover all space, each with about ``CELL_WORDS`` words if the points are ``share`` of them."""
    done = []
    waiting = [(points, np.zeros(_DIMENSIONS, np.int8), np.full(_DIMENSIONS, 127, np.int8))]
    while waiting:
        own, low, high = waiting.pop()
        plane = _halves(own) if len(own) > max(1, CELL_WORDS * share) else None
        if plane is None:
            done.append(Cell(len(done), low, high))
            continue
        letter, last = plane
        lower = own[:, letter] <= last
        low_of_upper, high_of_lower = low.copy(), high.copy()
        low_of_upper[letter], high_of_lower[letter] = last + 1, last
        waiting += [(own[lower], low, high_of_lower), (own[~lower], low_of_upper, high)]
    return done


def steps_to_box(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each point lies outside the box, in steps of one letter."""
    return (points - np.clip(points, low, high)).astype(np.int16).__abs__().sum(1)


def points_within(members: np.ndarray, asked: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (row of ``asked``, row of ``members``) at most ``reach`` steps apart.

    A k-d tree over the members, built as far down as the points asked for lead.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    waiting = [(np.arange(len(members)), np.arange(len(asked)))]
    while waiting:
        inside, near = waiting.pop()
        if not len(inside) or not len(near):
            continue
        own = members[inside]
        near = near[steps_to_box(asked[near], own.min(0), own.max(0)) <= reach]
        plane = _halves(own) if len(inside) > LEAF_WORDS else None
        if plane is None:
            step = max(1, AT_ONCE // (len(inside) * _DIMENSIONS))
            for at in range(0, len(near), step):
                some = near[at : at + step]
                steps = np.abs(asked[some][:, None, :] - own).sum(2, dtype=np.int16)
                a, b = np.nonzero(steps <= reach)
                found.append((some[a], inside[b]))
        else:
            lower = own[:, plane[0]] <= plane[1]
            waiting += [(inside[lower], near), (inside[~lower], near)]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each row of letters differs from its counterpart, as long or one longer, by one edit."""
    size = words.shape[1]
    same = words == others[:, :size]
    if others.shape[1] == size:
        return (~same).sum(1) == 1
    before = np.logical_and.accumulate(same, 1).sum(1)
    after = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], 1).sum(1)
    return before + after >= size


def _letters(words: pa.Array) -> np.ndarray:
    """Words of equal length as rows of letters; every letter here fits in one byte of Latin-1."""
    data = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(data, np.uint8).reshape(len(words), -1)


def _dealer(tops: dict[int, list[Cell]]):
    """Sends each word to its own cell and, as a question, to those within its reach."""

    def dealt(batches):
        for batch in batches:
            word, n = batch.column("word"), batch.column("n")
            lengths = pc.utf8_length(word).to_numpy()
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = letter_counts(_letters(word.take(pa.array(rows)))) if {length, length + 1} & tops.keys() else None
                for of_length, reach in ((length, 2), (length + 1, 1)):
                    for cell in tops.get(of_length, [None]):
                        steps = np.zeros(len(rows)) if cell is None else steps_to_box(points, cell.low, cell.high)
                        at_home = (steps == 0) & (of_length == length)
                        for asks, chosen in ((False, rows[at_home]), (True, rows[steps <= reach])):
                            if len(chosen):
                                take = pa.array(chosen)
                                same = lambda value, kind: pa.array(np.full(len(chosen), value), kind)
                                yield pa.record_batch({
                                    "length": same(of_length, pa.int32()),
                                    "cell": same(0 if cell is None else cell.number, pa.int32()),
                                    "asks": same(asks, pa.bool_()),
                                    "word": word.take(take),
                                    "n": n.take(take),
                                })

    return dealt


def _pairs_of_cell(table: pa.Table) -> pa.Table:
    """(``word``, ``near``, ``n``): the words one edit away from each other, with the near one's count."""
    asks = table.column("asks")
    members = table.filter(pc.invert(asks)).combine_chunks()
    found = []
    if members.num_rows:
        length = table.column("length")[0].as_py()
        own, own_n = members.column("word").combine_chunks(), members.column("n").combine_chunks()
        own_letters = _letters(own)
        own_points = letter_counts(own_letters)
        for shorter in (0, 1):
            askers = table.filter(pc.and_(asks, pc.equal(pc.utf8_length(table.column("word")), length - shorter)))
            if not askers.num_rows:
                continue
            word, n = askers.column("word").combine_chunks(), askers.column("n").combine_chunks()
            letters = _letters(word)
            a, b = points_within(own_points, letter_counts(letters), 2 - shorter)
            step = max(1, AT_ONCE // length)
            edited = [one_edit_apart(letters[a[i : i + step]], own_letters[b[i : i + step]]) for i in range(0, len(a), step)]
            keep = np.concatenate([np.empty(0, bool), *edited])
            a, b = pa.array(a[keep]), pa.array(b[keep])
            found.append((word.take(a), own.take(b), own_n.take(b)))
            if shorter:
                found.append((own.take(b), word.take(a), n.take(a)))
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("n", pa.int64())])
    return pa.concat_tables([pa.table(list(f), schema=schema) for f in found]) if found else schema.empty_table()


def _tree_tops(words: DataFrame) -> dict[int, list[Cell]]:
    """Cells for each length that has too many words for one task."""
    sizes = words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    crowded = {r.length: r.n for r in sizes.where(F.col("n") > CELL_WORDS).collect()}
    if not crowded:
        return {}
    share = min(1.0, SAMPLED_WORDS / sum(crowded.values()))
    sample = words.where(F.length("word").isin(list(crowded))).sample(share, seed=1).select("word").toArrow().column("word")
    lengths = pc.utf8_length(sample)
    return {
        length: cells_of(letter_counts(_letters(own.combine_chunks())), share)
        for length in crowded
        if len(own := sample.filter(pc.equal(lengths, length)))
    }


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``n``) for all distinct ``words`` (``word``, ``n``) that are one edit apart, both ways."""
    dealt = words.select("word", "n").mapInArrow(_dealer(_tree_tops(words)), "length int, cell int, asks boolean, word string, n long")
    return dealt.groupBy("length", "cell").applyInArrow(_pairs_of_cell, "word string, near string, n long")


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(``word``, ``root``) for words with a form. Each step multiplies the count, so chains are short."""
    roots, reached, longest = forms.select("word", F.col("form").alias("root")).checkpoint(), 1, 0
    while MORE_FREQUENT ** (longest + 1) * LEAST_COUNT <= most:
        longest += 1
    while reached < longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        reached *= 2
    return roots


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of the texts.

    Words have LEAST_LETTERS letters and LEAST_COUNT occurrences or more. Its form is the most
    frequent word one edit away (of equals the first in code-point order) if that has
    MORE_FREQUENT times its occurrences, else null; its root is where the forms end. Null and
    empty texts have no words, repeated rows count each time, and an empty table has no result.
    """
    words = count_words(docs, text_col).where(F.col("n") >= LEAST_COUNT).checkpoint()
    nearest = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("form"))).alias("nearest")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), nearest)
    has_form = -F.col("nearest.less") >= MORE_FREQUENT * F.col("n")
    known = words.join(near, "word", "left").select(
        "word",
        F.when(has_form, F.col("nearest.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("nearest.less")).alias("form_n"),
    ).checkpoint()
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(known.where("form IS NOT NULL"), most)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
