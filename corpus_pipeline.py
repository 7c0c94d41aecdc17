"""Turns a table of documents into packed training sequences.

Five stages, each a function of (spark, docs, sf_dir) that works on all rows its
predecessor kept: documents judged bad go, one document of each group of near
copies stays, passages that an earlier document has are cut out, personal data is
masked, and what is left is packed into sequences. ``run`` writes each stage's
result to shared storage before the next one reads it.

``docs`` needs the columns doc_id and text. Others are carried along, and n_chars, if
there is one, follows the text.
Each operator's module says what it makes of nulls, repeated rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import packing, pii, quality, simhash, suffix_dedup
from campusflow.llm.tables import stored

#: Workers that have run all stages hold memory of each, so packing remembers few words here.
REMEMBERED_WORDS = 50_000


def measured(docs: DataFrame) -> DataFrame:
    """Texts that changed have a new length."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return measured(suffix_dedup.drop_repeats(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return measured(pii.mask(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, remembered=REMEMBERED_WORDS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over a folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
