"""Operators on whole small tables against plain Python versions that compare everything with everything."""

import os
import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventloom.llm import chat_trees, decontaminate, entries, substring_dedup, token_totals
from eventloom.llm.texts import read_documents


@pytest.fixture(scope="module")
def texts(spark, tables_dir):
    return {r.doc_id: r.text or "" for r in read_documents(spark, tables_dir).collect()}


def item_shingles(text, width=5):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def leaks(texts, items):
    """Every document compared with every item."""
    found = set()
    held = {(doc_id, width): item_shingles(doc, width) for doc_id, doc in texts.items() for width in range(1, 6)}
    for item_id, text in items:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        width = min(5, len(words))
        own = item_shingles(text, width) if words else set()
        for doc_id in texts:
            shared = len(own & held[doc_id, width]) if own else 0
            if shared and 100 * shared >= 80 * len(own):
                found.add((doc_id, item_id, shared, len(own)))
    return found


def test_leaks_are_those_of_all_pairs(spark, tables_dir, texts):
    items = [tuple(r) for r in entries.read_benchmark(spark, tables_dir).select("item_id", "text").collect()]
    found = entries.benchmark_leaks(spark, tables_dir).collect()
    assert found and {tuple(r)[:4] for r in found} == leaks(texts, items) and len(found) == len(set(found))


def test_short_and_damaged_items(spark, monkeypatch):
    # Made-up words; the second document lacks more of the item than may be missing.
    words = [f"w{i}" for i in range(60)]
    damaged = lambda *at: " ".join("other" if i in at else w for i, w in enumerate(words))
    texts = {1: damaged(20, 40), 2: damaged(10, 20, 30, 40), 3: "lead in " + damaged() + " end", 4: "only w1 w2", 5: "", 6: "w2 w1"}
    items = [(1, damaged()), (2, "W1, w2!"), (3, "w1"), (4, None), (5, "..."), (6, "w5 w6 w7 w8"), (7, "w5 w6 w7 w8 w9")]
    docs = spark.createDataFrame([*texts.items(), (None, damaged())], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = leaks(texts, items)
    assert {(1, 1), (3, 1), (4, 2), (6, 3)} <= {row[:2] for row in expected} and (2, 1) not in {row[:2] for row in expected}
    for most in (decontaminate.MOST_BROADCAST_ROWS, 0):  # the second shuffles all tables
        monkeypatch.setattr(decontaminate, "MOST_BROADCAST_ROWS", most)
        assert {tuple(r)[:4] for r in decontaminate.leaked_items(docs, benchmark).collect()} == expected
    none = docs.where("false")
    assert decontaminate.leaked_items(none, benchmark).isEmpty()
    assert decontaminate.leaked_items(docs, benchmark.where("false")).isEmpty()


def without_repeats(rows, n=20):
    """Words left of each (id, words) row, in order of ids, when every window is looked up in a table of first starts."""
    first, result = {}, {}
    for doc_id, words in rows:
        for i in range(len(words) - n + 1):
            first.setdefault(tuple(words[i : i + n]), (doc_id, i))
    for doc_id, words in rows:
        gone = set()
        for i in range(len(words) - n + 1):
            if first[tuple(words[i : i + n])] != (doc_id, i):
                gone.update(range(i, i + n))
        result[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def split_words(text):
    return [w for w in re.split(r"[ \t-\r]+", text) if w]


def test_removed_passages_are_those_that_start_earlier(spark, tables_dir, texts):
    found = substring_dedup.remove_repeats(read_documents(spark, tables_dir)).collect()
    expected = without_repeats([(i, split_words(texts[i])) for i in sorted(texts)])
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(0 < removed < n for n, removed, _ in expected.values())


@pytest.mark.parametrize("batch", [substring_dedup.BATCH_BYTES, 1])
def test_passages_that_repeat_within_themselves(spark, monkeypatch, batch):
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", batch)
    # Made-up texts of few different words: windows overlap their own copies.
    draw = random.Random(4)
    texts = ["x " * 70, "x y " * 40, "x " * 19, "x " * 20, "a b c " * 9 + "x " * 30]
    line = [f"l{i}" for i in range(50)]
    for _ in range(60):
        start, end = sorted(draw.choices(range(51), k=2))
        texts.append(" ".join(draw.choices("xy", k=draw.randint(0, 9)) + line[start:end] * draw.randint(1, 2)))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == without_repeats([(i, text.split()) for i, text in rows])


def test_documents_meet_on_anchors_alone():
    line = [f"l{i}" for i in range(20)]
    hashes, anchors, at, _, firsts = substring_dedup.windows_of([" ".join(["a", *line]).encode(), " ".join(["b", "c", *line]).encode()])
    assert hashes[1] == hashes[4] and anchors[1] == anchors[4] and at[1] - firsts[1] == at[4] - firsts[4]


def credentials(text):
    """Kind, start and end of each credential of a known form."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_credentials_of_every_text(spark, tables_dir, texts):
    rows = {r.doc_id: r for r in entries.secret_scan(spark, tables_dir).collect()}
    assert rows.keys() == texts.keys()
    total = 0
    for doc_id, text in texts.items():
        found = credentials(text)
        spans = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in found]
        row = rows[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(kind == k for _, kind, _ in found) for k in range(3)]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) | {""}
        total += len(found)
    assert total


def test_token_file_holds_the_ids_of_the_tokenizers_library(spark, tables_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, entries.token_file_index(spark, tables_dir).collect())) == expected


def test_equal_texts_of_the_whole_table(spark, tables_dir, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    expected = [
        (i, max(group), len(group), i == max(group), sha256(text.encode()).hexdigest()) for text, group in groups.items() for i in group
    ]
    assert len(groups) < len(texts)
    assert sorted(map(tuple, entries.exact_duplicates(spark, tables_dir).collect())) == sorted(expected)


def test_all_conversations_come_back(spark, tables_dir, tmp_path):
    table = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    tokenizer = entries.tokenizer_file(spark, "byte_bpe_50k.json")
    turns = defaultdict(list)
    for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn)):
        turns[r.conv_id].append((r.role or "", r.text or ""))
    whole = chat_trees.whole_conversations(table).checkpoint()
    chat_trees.pack_conversations(whole, tokenizer).write.parquet(f"{tmp_path}/packs")
    read = chat_trees.unpack_conversations(spark.read.parquet(f"{tmp_path}/packs"), tokenizer)
    rows = whole.select("conv_id", "same").join(read, "same").collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in rows} == turns and len(rows) == len(turns)
    assert all(r.learned == "".join(x for role, x in turns[r.conv_id] if role == "assistant") for r in rows)


def test_totals_equal_a_recount_after_random_changes(spark, tmp_path):
    draw, path, held = random.Random(8), f"{tmp_path}/totals", {}
    table = lambda rows: spark.createDataFrame(rows, token_totals._COUNTS)
    for batch in range(4):
        new = [(100 * batch + i, draw.choice("ab"), draw.choice(["en", None]), "v", draw.randint(0, 9)) for i in range(30)]
        gone = draw.sample(sorted(held), len(held) // 4)
        changes = token_totals.inserted(table(new)).unionByName(token_totals.deleted(table([held.pop(i) for i in gone])))
        for _ in range(2):  # a batch that is sent again changes nothing
            token_totals.commit_batch(changes, path, str(batch))
        held |= {row[0]: row for row in new}
    totals = defaultdict(lambda: [0, 0])
    for _, *key, n in held.values():
        totals[tuple(key)][0] += 1
        totals[tuple(key)][1] += n
    assert {tuple(r)[:3]: list(r)[3:] for r in token_totals.token_totals(spark, path).collect()} == totals


def test_toxicity_of_documents_whose_labels_were_held_out(spark, data_dir):
    # The smaller tables have too few toxic labels to learn from.
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic IS NOT NULL")
    rows = entries.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    toxic = np.array([r.score for r in rows if r.toxic])[:, None]
    clean = np.array([r.score for r in rows if not r.toxic])
    assert ((toxic > clean) + 0.5 * (toxic == clean)).mean() >= 0.9
    assert np.mean([r.toxic for r in rows if r.predicted]) >= 0.9
