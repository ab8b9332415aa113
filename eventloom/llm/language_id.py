"""The language of a document from its characters, by a sparse multinomial logistic model.

Runs of one to three characters are hashed into buckets and weighted by TF-IDF; how many
documents hold a bucket is counted over all of them. The weights are learned from a bounded
sample with the follow-the-regularised-leader rule, whose elastic net keeps most of them at
zero. A temperature, fitted on part of the sample that no weight was learned from, turns the
model's scores into probabilities that can be trusted.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import id_and_text, map_rows, text_or_empty

UNKNOWN = "und"
LONGEST_RUN, BUCKET_BITS = 3, 14
BUCKETS = 1 << BUCKET_BITS
# Documents of each language that the weights are fitted on, about, and languages at most (the most frequent ones).
LEARNED_DOCUMENTS, LEARNED_LANGUAGES = 1000, 200
# Every fifth document of the sample fits the temperature instead.
CALIBRATION_STEP = 5
EPOCHS, RATE, SMOOTHING, L1, L2 = 3, 1.0, 1.0, 0.02, 0.001
LETTER = re.compile(r"[^\W\d_]")
_ODD = [np.uint32(f) for f in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


class Model(NamedTuple):
    languages: list[str]
    rarity: np.ndarray  # inverse document frequency of each bucket
    weights: np.ndarray  # a row for each bucket, a column for each language
    temperature: float


def run_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the text's character runs and how often each occurs; case is ignored."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts, mixed = np.zeros(BUCKETS, np.int64), np.zeros(len(codes), np.uint32)
    for i, odd in enumerate(_ODD[:LONGEST_RUN]):
        mixed = (mixed[: len(codes) - i] ^ (codes[i:] + np.uint32(i + 1))) * odd
        mixed ^= mixed >> np.uint32(15)
        counts += np.bincount((mixed * _ODD[0]) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def weighted(buckets: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of length one."""
    values = (1 + np.log(counts)) * rarity[buckets]
    return values / max(1e-12, math.sqrt(values @ values))


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """How many documents hold each bucket, and how many there are."""

    def counted(given):
        holding, total = np.zeros(BUCKETS, np.int64), 0
        for (text,) in given:
            holding[run_buckets(text)[0]] += 1
            total += 1
        yield -1, total
        yield from ((i, n) for i, n in enumerate(holding.tolist()) if n)

    counts = map_rows(docs.select(text_or_empty(text_col)), counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {r.bucket: r.n for r in counts.collect()}
    total = found.pop(-1, 0)
    holding = np.zeros(BUCKETS, np.int64)
    holding[list(found)] = list(found.values())
    return holding, total


def probabilities(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(-1, keepdims=True))
    return shares / shares.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[int, np.ndarray, np.ndarray]], n_languages: int) -> np.ndarray:
    """Weights by follow-the-regularised-leader; a row is (language, buckets, values)."""
    lead = np.zeros((BUCKETS, n_languages))
    squares = np.zeros((BUCKETS, n_languages))

    def weights(lead: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares)) / RATE + L2)

    for _ in range(EPOCHS):
        for language, buckets, values in rows:
            now, seen = weights(lead[buckets], squares[buckets]), squares[buckets]
            error = probabilities(values @ now)
            error[language] -= 1
            slope = values[:, None] * error
            grown = seen + slope * slope
            lead[buckets] += slope - (np.sqrt(grown) - np.sqrt(seen)) / RATE * now
            squares[buckets] = grown
    return weights(lead, squares)


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The divisor of the scores that makes the true languages likeliest, by golden-section search.

    As if one more document had been wrong, so that a faultless sample doesn't make every score certain.
    """
    if not len(scores) or scores.shape[1] < 2:
        return 1.0
    wrong = 1 / (len(scores) + 2)
    targets = np.full(scores.shape, wrong / (scores.shape[1] - 1))
    targets[np.arange(len(scores)), languages] = 1 - wrong
    loss = lambda log: -(targets * np.log(probabilities(scores / math.exp(log)) + 1e-12)).sum()
    low, high, ratio = -4.0, 4.0, (math.sqrt(5) - 1) / 2
    while high - low > 1e-3:
        left, right = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, right) if loss(left) <= loss(right) else (left, high)
    return math.exp((low + high) / 2)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model of the languages in ``lang_col``. Rows without a language count for the document frequencies only.

    About LEARNED_DOCUMENTS documents of each language are drawn at random, independent of their
    text, so that many copies of one document don't fill the sample. Weights are fitted in one task.
    """
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), text_or_empty(text_col).alias("text")).where("lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LEARNED_LANGUAGES).collect()
    languages = sorted(r.lang for r in sizes)
    holding, total = document_frequencies(docs, text_col)
    rarity = np.log((1 + total) / (1 + holding)) + 1
    if not languages:
        return Model([], rarity, np.zeros((BUCKETS, 0)), 1.0)

    shares = F.create_map(*(F.lit(v) for r in sizes for v in (r.lang, LEARNED_DOCUMENTS / r["count"])))
    sample = labelled.where(F.rand(1) < shares[F.col("lang")])
    place = {lang: i for i, lang in enumerate(languages)}

    def measured(given):
        for lang, text in given:
            buckets, counts = run_buckets(text)
            yield place[lang], buckets.tolist(), counts.tolist()

    def fitted(given):
        rows = [(lang, np.array(b), weighted(np.array(b), np.array(n), rarity)) for lang, b, n in given]
        weights = fit_weights([r for i, r in enumerate(rows) if i % CALIBRATION_STEP], len(languages))
        kept = rows[::CALIBRATION_STEP]
        scores = np.array([values @ weights[buckets] for _, buckets, values in kept]).reshape(-1, len(languages))
        yield weights.astype(np.float32).tobytes(), fit_temperature(scores, np.array([r[0] for r in kept], int))

    features = map_rows(sample, measured, "lang int, buckets array<int>, counts array<int>", lambda row: 16 * len(row[1]))
    shuffled = features.repartition(1).sortWithinPartitions(F.xxhash64("buckets", "counts"), "lang")
    weights, temperature = map_rows(shuffled, fitted, "weights binary, temperature double").first()
    return Model(languages, rarity, np.frombuffer(bytes(weights), np.float32).reshape(BUCKETS, -1), temperature)


def predict_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language, for every row's whole text.

    Texts without a letter, null ones included, are ``und`` with a score of 0; so is everything if
    no language was learned. Repeated rows and null ids are treated like any other.
    """

    def rows(given) -> Iterator[tuple]:
        for doc_id, text in given:
            if not model.languages or not LETTER.search(text):
                yield doc_id, UNKNOWN, 0.0
                continue
            buckets, counts = run_buckets(text)
            shares = probabilities(weighted(buckets, counts, model.rarity) @ model.weights[buckets] / model.temperature)
            best = int(shares.argmax())
            yield doc_id, model.languages[best], float(shares[best])

    return map_rows(id_and_text(docs, id_col, text_col), rows, "doc_id long, lang_pred string, score double")
