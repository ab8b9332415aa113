"""Near-duplicate groups against a comparison of all documents, over whole tables."""

import re
from collections import Counter, defaultdict

import pytest

from eventloom.llm import near_dedup
from eventloom.llm.texts import read_documents

SHINGLE = 4


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < SHINGLE:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}


def groups_of_all_pairs(rows):
    """The smallest id that links of 80 % lead to, for each id."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    holding, root = defaultdict(list), {doc_id: doc_id for doc_id, _ in sets}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for i, (doc_id, own) in enumerate(sets):
        shared = Counter(j for s in own for j in holding[s])
        for j, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(sets[j][1]) - n):
                one, two = sorted((find(doc_id), find(sets[j][0])))
                root[two] = one
        for s in own:
            holding[s].append(i)
    return {doc_id: find(doc_id) for doc_id, _ in sets}


@pytest.mark.parametrize(("folder", "block"), [("sf0.01", 1024), ("odd", 1024), ("sf0.01", 4)])
def test_groups_equal_a_comparison_of_all_documents(spark, data_dir, monkeypatch, folder, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    docs = read_documents(spark, f"{data_dir}/{folder}")
    expected = groups_of_all_pairs([tuple(r) for r in docs.select("doc_id", "text").collect()])
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, SHINGLE).collect()}
    assert found == expected
    assert len(set(expected.values())) < len(expected)


def test_a_bucket_too_large_for_one_task_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MOST_COMPARED", 10)
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    core = [f"c{i}" for i in range(200)]
    # Copies of one document with a word or two changed; those with 16 changes are linked with none.
    rows = [(i, " ".join(f"x{i}-{k}" if k % (200 // (16 if i % 10 == 9 else 1 + i % 2)) == 5 else w for k, w in enumerate(core))) for i in range(120)]
    expected = groups_of_all_pairs(rows)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), SHINGLE).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert 5 < len(set(expected.values())) < 60


def test_an_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    assert near_dedup.near_duplicates(docs.where("doc_id > 1")).count() == 0
