"""The stages of the corpus pipeline on a table whose columns have the names that the stages use themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the and with house that light", "de": "und der nicht haus zeit schule", "fr": "le dans maison avec très école", "es": "el casa con niño que mañana"}
FOREIGN = [
    "日本語の文章はここにあります。学校へ行きました。", "Это предложение написано на русском языке и не должно остаться",
    "A nyelvek tanulása hosszú folyamat, amelyhez türelem és gyakorlás szükséges",
    "xq zvkj wpqh gkzx jjqv xwzt bvkq zzpx qjkw vxhz kqpt wzxj",
]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts are made up for the test: four learned languages, foreign ones, copies and odd rows."""
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=30)), lang) for i, lang in enumerate(list(WORDS) * 40)]
    rows += [(500 + i, text, None) for i, text in enumerate(FOREIGN)]
    rows += [(600, rows[0][1], "en"), (601, None, None), (602, "", "en"), (0, rows[0][1], "en"), (None, rows[1][1], "de")]
    table = spark.createDataFrame([(i, t, lang, "ab"[n % 2]) for n, (i, t, lang) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    own = {name: F.lit(f"own {name}") for name in ("size", "score", "target", "lang_pred", "before", "slot", "place", "copy", "copies", "row", "document", "component_id", "again")}
    return table.withColumns(own | {"notes": F.create_map(F.lit("a"), F.lit(1)), "n_chars": F.char_length("text").cast("long")})


def test_every_stage_keeps_the_callers_columns(spark, documents):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, "")
        assert result.columns == documents.columns, name
        assert result.where("size <> 'own size' or target <> 'own target' or score <> 'own score' or notes['a'] <> 1").count() == 0
        assert stage(spark, documents.limit(0), "").count() == 0


def test_foreign_text_goes_and_clean_documents_stay(spark, documents):
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, documents, "").select("doc_id").collect()}
    assert kept == {*range(160), 600, None}


def test_all_stages_in_turn(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "ids", "n_tokens"]
    ids = {r["doc_id"] for r in encoded.collect()}
    assert ids and 600 not in ids and not ids & set(range(500, 504))
