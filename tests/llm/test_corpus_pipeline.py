"""Each stage of the corpus pipeline on small made-up documents, with null, empty and repeated ones."""

import pytest

import corpus_pipeline
from eventloom.llm import entries, toxicity
from eventloom.llm.lexicon import Term

SCHEMA = "doc_id long, text string, lang string, row string, kept int"
LONG = " ".join(f"w{i}" for i in range(300))
ITEM = "which of these seven made up words is the odd one out today"
ROWS = [
    (1, LONG), (2, LONG), (2, LONG), (3, LONG + " end"), (4, None), (5, ""), (None, "you blockhead"), (None, "a fine text"),
    (6, "you blockhead"), (6, "another fine text"), (7, f"{LONG[:400]} {ITEM} {LONG[900:]}"), (8, ITEM), (9, "short"),
]


@pytest.fixture
def tables(spark, tmp_path):
    def written(rows, name="documents"):
        spark.createDataFrame([(*r, "en", "r", 1) for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return written, str(tmp_path)


def kept(stage, spark, tables, rows=ROWS):
    docs = tables[0](rows)
    result = stage(spark, docs, tables[1])
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=repr)


def without(*gone):
    return sorted([r for i, r in enumerate(ROWS) if i not in gone], key=repr)


def test_toxic_documents_go_one_by_one(spark, tables, monkeypatch):
    model = toxicity.Model([Term("blockhead")], [9.0, 0.0, 0.0, -5.0])
    monkeypatch.setattr(entries, "toxicity_model", lambda *_: model)
    assert kept(corpus_pipeline.drop_toxic, spark, tables) == without(6, 8)


def test_one_of_each_text_stays(spark, tables):
    rows = kept(corpus_pipeline.drop_exact_copies, spark, tables)
    texts = [text or "" for _, text in rows]
    assert len(texts) == len(set(texts)) and set(texts) == {text or "" for _, text in ROWS}


def test_one_of_each_group_stays(spark, tables):
    rows = kept(corpus_pipeline.drop_near_copies, spark, tables)
    assert len([text for _, text in rows if text and text.startswith(LONG)]) == 1
    # Documents without text are linked with nothing.
    assert {(4, None), (5, ""), (9, "short"), (8, ITEM), (None, "a fine text")} <= set(rows)
    assert len([text for _, text in rows if text == "you blockhead"]) == 1


def test_documents_with_benchmark_items_go(spark, tables):
    assert kept(corpus_pipeline.drop_leaks, spark, tables) == without(10, 11)


@pytest.mark.parametrize("rows", [ROWS, []])
def test_all_stages_in_a_row(spark, tables, rows):
    tables[0](rows)
    result = corpus_pipeline.run(spark, tables[1])
    texts = [r.text for r in result.collect()]
    assert len(texts) == len(set(texts))
    assert bool(rows) == ("short" in texts) and ITEM not in texts
    assert all(r.n_tokens * 4 == len(r.ids) for r in result.collect())
