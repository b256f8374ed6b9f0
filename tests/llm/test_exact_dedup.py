"""Exact duplicates on small made-up rows against a brute-force grouping."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from paylens.llm.exact_dedup import exact_duplicates, is_marked

TEXTS = [None, "", " ", "\t\r\n \x0b\x0c", "a b", "a  b", "a\tb", " a b", "a b", "a b", "x" * 100_000, "x" * 100_000 + " ", "Ünï", "once"]


def brute_force(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    return {
        doc: (min(docs), len(docs), doc == min(docs), hashlib.sha256(text.encode()).hexdigest())
        for text, docs in groups.items()
        for doc in docs
    }


def found(documents):
    rows = exact_duplicates(documents).withColumn("hex", F.lower(F.hex("digest"))).collect()
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["hex"]) for r in rows}


def test_equal_texts_are_found_and_others_pass(spark):
    rows = list(enumerate(TEXTS)) + [(100 + i, f"text {i % 700}") for i in range(1500)] + [(5000 + i, "held by a third of all rows") for i in range(800)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"digest": F.lit(1), "row": F.lit("kept"), "count": F.lit(0)})
    assert found(documents.repartition(7)) == brute_force(rows)
    assert exact_duplicates(documents.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rows = [(7, "same"), (7, "same"), (None, "same"), (9, "same"), (None, "no id"), (None, "no id")]
    result = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = [(r["doc_id"], r["keep_id"], r["group_size"]) for r in result.where("kept").collect()]
    assert sorted(kept, key=str) == [(7, 7, 4), (None, None, 2)] and result.count() == 6


def test_places_read_back_as_they_were_marked(spark):
    marked = spark.createDataFrame([(p,) for p in (0, 7, 8, 4097, 32767)], "place long")
    bitmap = marked.agg(F.bitmap_construct_agg("place").alias("bits"))
    read = spark.range(1 << 15).join(bitmap).where(F.expr(is_marked("bits", "id")))
    assert [r["id"] for r in read.orderBy("id").collect()] == [0, 7, 8, 4097, 32767]
