"""Spelling variants, phrases and languages against plain Python versions on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventloom.llm import collocations, language_id, spelling

SCHEMA = "doc_id long, text string, lang string, word string, n int, score string"


def table(spark, rows):
    """Documents with further columns that are named like those of the results."""
    return spark.createDataFrame([(*row, "w", 1, "s") for row in rows], SCHEMA)


def misspelled(words, seed):
    """Texts of these words in which some have one letter less, more or another one (made up)."""
    draw = random.Random(seed)
    for doc_id in range(60):
        text = []
        for _ in range(120):
            word = draw.choice(words)
            at = draw.randrange(len(word))
            edited = [word[:at] + word[at + 1 :], word[:at] + "q" + word[at:], word[:at] + "ß" + word[at + 1 :]]
            text.append(draw.choice(edited) if draw.random() < 0.3 else word.upper() if draw.random() < 0.2 else word)
        yield doc_id, " ".join(text), "en"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


@pytest.mark.parametrize("cell_words", [20_000, 20])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    draw = random.Random(3)
    words = ["".join(draw.choice("abdeélnrst") for _ in range(draw.randint(5, 9))) for _ in range(60)]
    rows = [*misspelled(words, 5), (None, None, None), (7, "", "en"), (7, "x" * 5000 + " ", "en"), *[(8, "longword's " * 9, "en")] * 2]
    counts = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), run) for _, text, _ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 20
    assert {tuple(r) for r in spelling.spelling_variants(table(spark, rows)).collect()} == expected


def test_chains_of_forms_end_at_the_last(spark):
    rows = [(i, (w + " ") * n, None) for i, (w, n) in enumerate([("aaaaaa", 5), ("aaaaab", 25), ("aaaabb", 125), ("aaabbb", 625)])]
    roots = {r.word: r.root for r in spelling.spelling_variants(table(spark, rows)).collect()}
    assert roots == dict.fromkeys(roots, "aaabbb") and len(roots) == 4


def brute_collocations(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] <= a}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, first, rest) in enumerate(sorted(scored)[:best], 1):
            yield lang, rank, phrase.decode(), -a, first, rest, totals[lang], -score


@pytest.mark.parametrize("range_bytes", [16 << 20, 3000])
def test_phrases_equal_counts_of_all_windows(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    draw = random.Random(1)
    words = ["The", "of", "New", "York", "city", "é日", "a\xa0b", "x", "state", "über"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(150))
    rows = [(i, text() + "in the middle of nowhere. ", draw.choice(["en", "en", "de", None])) for i in range(60)]
    # One word is a third of all.
    rows += [(None, None, None), (1, "", "fr"), (2, "  ,. ", "fr"), (3, "the " * 4000, "en"), (4, "New York " * 30, "en"), (4, "New York " * 30, "en")]
    found = collocations.collocations(table(spark, rows), least=12, best=40).collect()
    assert sorted(map(tuple, found)) == sorted(brute_collocations(rows, 12, 40))


def test_packed_automata_come_back_and_join(spark):
    texts = [b"a b c. a b d", b"b c a b d", b"z"]
    one, two = collocations.CountAutomaton.of(texts[:1]), collocations.CountAutomaton.of(texts[1:])
    joined = collocations.CountAutomaton.union([collocations.CountAutomaton.unpacked(a.packed()) for a in (one, two)])
    whole = collocations.CountAutomaton.of(texts)
    assert joined.words.equals(whole.words)
    assert np.array_equal(joined.windows, whole.windows) and np.array_equal(joined.weights, whole.weights)
    assert [whole.place(w) for w in ([b"a"], [b"a", b"b", b"d"], [b"aa"], [b"zz"])] == [0, 1, 2, len(whole.windows)]


SYLLABLES = {"en": "the ing wh ou ght er", "de": "sch ung ein ü ß ver", "fr": "eau ç è oi que ment"}


def made_up_text(lang, draw):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 3))) for _ in range(draw.randint(3, 40)))


def test_languages_of_new_texts_are_recognised(spark):
    draw = random.Random(2)
    rows = [(i, made_up_text(lang, draw), lang) for i, lang in enumerate(draw.choices(list(SYLLABLES), [8, 1, 1], k=600))]
    learned = table(spark, [*rows[:400], (1, None, "de"), (None, "the", None)])
    model = language_id.learn_languages(learned)
    asked = table(spark, [*rows[400:], (1000, None, None), (1001, "", "en"), (1002, "12 +? 3", "en"), (None, "the whing", "en")])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(asked, model).collect()}
    assert len(found) == 204
    assert np.mean([found[i][0] == lang for i, _, lang in rows[400:]]) > 0.97
    assert all(found[i] == ("und", 0.0) for i in (1000, 1001, 1002)) and found[None][0] == "en"
    assert all(0 <= score <= 1 for _, score in found.values())
    # Most weights are zero.
    assert (model.weights == 0).mean() > 0.5


def test_temperature_undoes_overconfidence():
    draw = np.random.default_rng(4)
    scores = draw.normal(size=(4000, 3)) * 2
    shares = language_id.probabilities(scores)
    languages = (draw.random((4000, 1)) > np.cumsum(shares, 1)).sum(1)
    assert language_id.fit_temperature(scores * 5, languages) == pytest.approx(5, rel=0.1)


def test_empty_tables(spark):
    empty = table(spark, [(1, "a", "b")]).where("doc_id > 1")
    assert spelling.spelling_variants(empty).count() == 0
    assert collocations.collocations(empty).count() == 0
    model = language_id.learn_languages(empty)
    assert language_id.predict_languages(empty, model).count() == 0
    assert language_id.predict_languages(table(spark, [(1, "a", "b")]), model).first()[:2] == (1, "und")
