"""Prepare a text corpus for training: five stages, each over all that the one before kept.

``STAGES`` lists them in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; :func:`run` writes it as Parquet and hands the copy to the
next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.bpe import encode_texts
from paylens.llm.languages import keep_recognised, learn_languages
from paylens.llm.mixing import with_copies, word_count
from paylens.llm.secrets import redact_secrets
from paylens.llm.shingle_join import near_duplicates
from paylens.workspace import cut_lineage, new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that labelled documents are in."""
    return keep_recognised(docs, learn_languages(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group of near duplicates.

    Rows that share a ``doc_id`` are one document, of which one row stays, the
    first by text and then by its other columns. Rows without a ``doc_id`` all stay.
    """
    named = docs.where("doc_id is not null")
    first = near_duplicates(named).where("doc_id = component_id").select("doc_id").distinct()
    rows = named.join(first, "doc_id", "left_semi")
    repeated = cut_lineage(named.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    several = rows.join(repeated, "doc_id", "left_semi").select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    order = Window.partitionBy("doc_id").orderBy("text", F.to_json("row"))
    one = several.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")
    return rows.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(one).unionByName(docs.where("doc_id is null"))


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words follow their target weights."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    copies = with_copies(sized).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, ready to pack into training sequences."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secret_scan", blank_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
