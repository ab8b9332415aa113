"""Toxicity of documents from a lexicon learned from labelled ones.

Terms that set toxic documents apart are learned from a bounded sample. Scoring finds them
in whole texts, misspelled ones included, and looks at the words around each: a term
inside quotation marks or next to a word of reporting is more likely quoted than meant.
A logistic model over these counts, fitted on the same sample, gives the score.
"""

import math
import re
from collections import Counter
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.lexicon import EXACT, Lexicon, Term
from eventloom.llm.texts import id_and_text, map_rows

# Labelled documents of each label that the model is fitted on, at most.
LABELLED_TOXIC, LABELLED_CLEAN = 2500, 3500
# What a misspelled term counts, next to 1 for an exact one: it may be another word.
MISSPELLED_WORTH = 0.5
# Words on each side of a term that tell whether it is quoted.
CONTEXT_WORDS = 6
STEM_LENGTHS = range(4, 9)
# Least log-likelihood ratio of a term's document counts.
LEAST_SURPRISE = 20.0
_ODD = [(2654435761 * (2 * i + 1)) % 2**32 for i in range(8)]

WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile(r"""["“”„«»‹›]""")
REPORTING = frozenset(
    "said says quote quoted quotes called wrote word term insult slur reported according"
    " sagte nannte zitat wort dit disait citation mot dijo llamó cita palabra".split()
)
# Words that address the reader: next to them a term is more likely meant.
ADDRESS = frozenset("you your youre u du dich dein ihr tu toi vous vos tú usted eres".split())


class Model(NamedTuple):
    terms: list[Term]
    weights: list[float]  # the last one is the constant


def evidence(text: str, lexicon: Lexicon, seen: dict[str, int]) -> tuple[float, ...]:
    """Counts of exact, misspelled, quoted and addressed terms in a whole text, damped."""
    words = text.lower().split()
    hits = [i for i, word in enumerate(words) if (seen[word] if word in seen else _verdict(word, lexicon, seen))]
    exact = misspelled = quoted = addressed = 0
    for i in hits:
        around = words[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]
        before = " ".join(words[max(0, i - CONTEXT_WORDS) : i + 1])
        after = " ".join(words[i : i + CONTEXT_WORDS + 1])
        near = {w.strip(".,;:!?") for w in around}
        if (QUOTES.search(before) and QUOTES.search(after)) or near & REPORTING:
            quoted += 1
        elif _verdict(words[i], lexicon, seen) == EXACT:
            exact += 1
            addressed += bool(near & ADDRESS)
        else:
            misspelled += 1
    return tuple(math.log1p(n) for n in (exact + MISSPELLED_WORTH * misspelled, quoted, addressed))


# Words whose verdict a worker keeps.
KEPT_WORDS = 500_000


def _verdict(word: str, lexicon: Lexicon, seen: dict[str, int]) -> int:
    found = seen.get(word)
    if found is None:
        kinds = [k for k in map(lexicon.match, WORD.findall(word)) if k]
        found = min(kinds, default=0)
        if len(seen) < KEPT_WORDS and len(word) <= 64:
            seen[word] = found
    return found


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model from documents with a label: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most LABELLED_TOXIC and LABELLED_CLEAN documents are used, chosen by a hash of their
    id. Rows with a null id or label are left out; without a toxic example every score is low.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    pick = lambda toxic, most: known.where(
        F.col("doc_id").isNotNull() & (F.col("toxic") == toxic)
    ).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = pick(1, LABELLED_TOXIC).unionByName(pick(0, LABELLED_CLEAN))
    sample = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("toxic", "text").checkpoint()

    def vocabulary(given):
        for place, toxic, text in given:
            yield place, toxic, sorted(set(WORD.findall(text.lower())))

    def chosen_terms(given):
        by_label = [], []
        for _, is_toxic, words in given:
            by_label[is_toxic].append(words)
        yield from choose_terms(by_label[1], by_label[0])

    # One task holds the vocabularies of the sample, the driver only the terms.
    placed = sample.select(F.monotonically_increasing_id(), "toxic", "text")
    words = map_rows(placed, vocabulary, "place long, toxic int, words array<string>", lambda r: 10 * len(r[2]))
    gathered = words.repartition(1).sortWithinPartitions("place")
    terms = [Term(*row) for row in map_rows(gathered, chosen_terms, "text string, stem boolean").collect()]

    def measured(given):
        lexicon, seen = Lexicon(terms), {}
        for toxic, text in given:
            yield toxic, list(evidence(text, lexicon, seen))

    rows = map_rows(sample, measured, "toxic int, counts array<double>").collect()
    return Model(terms, fit_logistic([r.counts for r in rows], [r.toxic for r in rows]))


def choose_terms(toxic: list[list[str]], clean: list[list[str]]) -> list[Term]:
    """Words and stems that occur in many toxic documents and hardly in clean ones.

    Copies of one toxic document would make all of its words look toxic, so of documents
    that share much of their rarer words only one counts.
    """
    toxic = unlike(toxic)
    counts, whole = Counter(), Counter()
    for words in toxic:
        counts.update(_forms(words))
        whole.update(words)
    counts = {t: n for t, n in counts.items() if n >= 3}
    inside = Counter()
    for words in clean:
        inside.update(counts.keys() & _forms(words))
    scale = len(toxic) / max(1, len(clean))
    worth = {
        t: n - 20 * inside[t] * scale
        for t, n in counts.items()
        if inside[t] * scale <= 0.02 * n and surprise(n, len(toxic), inside[t], len(clean)) >= LEAST_SURPRISE
    }
    terms = []
    # Of forms that occur in the same documents the longest says most.
    for form in sorted(worth, key=lambda t: (-worth[t], -len(t), t)):
        if not any(form.startswith(t.text) or t.text.startswith(form) for t in terms):
            terms.append(Term(form, stem=whole[form] < 0.9 * counts[form]))
    return terms


def _forms(words: list[str]) -> set[str]:
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n} | {w for w in words if len(w) > 3}


def surprise(a: int, of_a: int, b: int, of_b: int) -> float:
    """Log-likelihood ratio of a term in ``a`` of ``of_a`` documents and ``b`` of ``of_b``."""
    share = (a + b) / (of_a + of_b)
    return 2 * sum(n * math.log(n / (of * share)) for n, of in ((a, of_a), (b, of_b)) if n)


def unlike(documents: list[list[str]]) -> list[list[str]]:
    """The documents that share none of 8 MinHash values of their rarer words with an earlier one."""
    common = Counter(w for words in documents for w in words)
    seen, kept = set(), []
    for words in documents:
        rare = [crc32(w.encode()) for w in words if common[w] <= 0.1 * len(documents) + 1]
        codes = np.array(rare or [crc32(" ".join(words).encode())], np.uint32)
        marks = {(i, int((codes * np.uint32(odd)).min())) for i, odd in enumerate(_ODD)}
        if not marks & seen:
            kept.append(words)
        seen |= marks
    return kept


def fit_logistic(rows: list[list[float]], labels: list[int], rounds: int = 50) -> list[float]:
    """Weights of a logistic model with a small ridge penalty, by Newton's method."""
    if not any(labels):
        return [0.0] * len(rows[0] if rows else [0] * 3) + [-5.0]
    x = np.column_stack([np.array(rows, float), np.ones(len(rows))])
    y, weights = np.array(labels, float), np.zeros(x.shape[1])
    ridge = np.diag([0.01] * (x.shape[1] - 1) + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if abs(step).max() < 1e-6:
            break
    return weights.tolist()


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row's whole text.

    Null and empty texts have no evidence and get the lowest score of the model; repeated
    rows and null ids are scored like any other.
    """

    def rows(given):
        lexicon, seen = Lexicon(model.terms), {}
        for doc_id, text in given:
            total = sum(w * x for w, x in zip(model.weights, (*evidence(text, lexicon, seen), 1.0), strict=True))
            yield doc_id, 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    return map_rows(id_and_text(docs, id_col, text_col), rows, "doc_id long, score double")
