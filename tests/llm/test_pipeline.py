"""The stages of the corpus pipeline, each on small rows made up here."""

import random

import corpus_pipeline
import pytest

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abcdefghijklmno", k=RANDOM.randint(2, 8))) for _ in range(300)]
TEXTS = [" ".join(RANDOM.choices(WORDS, k=60)) for _ in range(12)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture
def folder(spark, scratch_dir):
    """Clean documents, a copy, a benchmark passage, an address and texts without letters."""
    texts = [*TEXTS, TEXTS[0], TEXTS[1] + " what is the made up answer to this question of ours", TEXTS[2][:150] + " me@made.up", "12 !", None]
    rows = [(i, t, "en" if i % 4 else None, "ab"[i % 2], len(t or ""), "mine") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    items = [("q", "What is the made up answer to this question of ours?")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    made = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    ids = {name: {r["doc_id"] for r in made[name].select("doc_id").collect()} for name in list(made)[:-1]}
    everything = set(range(17))
    assert ids["language identification"] == everything - {15, 16}
    assert ids["near duplicates"] == everything - {12, 13}
    assert ids["benchmark decontamination"] == everything - {13}
    assert ids["personal data"] == everything
    assert all(frame.columns == docs.columns for frame in list(made.values())[:-1])
    named = made["language identification"].select("lang", "score").distinct().collect()
    assert [tuple(r) for r in named] == [("en", "mine")]
    redacted = {r["doc_id"]: (r["text"], r["n_chars"]) for r in made["personal data"].collect()}
    assert redacted[14] == (TEXTS[2][:150] + " <EMAIL>", 158) and redacted[3][0] == TEXTS[3]
    taken = {r["doc_id"] for r in made["source mix"].select("doc_id").collect()}
    assert taken and taken <= everything


def test_empty_tables_give_an_empty_mix(spark, folder, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
