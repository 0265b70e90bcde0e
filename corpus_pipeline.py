"""From raw documents to training sequences.

``run(spark, folder)`` takes the ``documents`` table of a folder through all
``STAGES`` in order.  A stage gets the documents that the one before it kept and
returns what it keeps, with the same columns; the last returns sequences of token
ids.  Every stage is written as Parquet to the shared checkpoint folder and read
again, so that a lost executor costs no more than the stage at hand.  The first stage
drops rows without a ``doc_id``, which later ones could not tell apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.decontamination import without_test_items
from trafficrank.llm.language_id import UNKNOWN, identify, learn_languages
from trafficrank.llm.line_dedup import remove_spread_lines
from trafficrank.llm.near_duplicates import near_duplicates
from trafficrank.llm.packing import pack
from trafficrank.llm.tokens import default_tokenizer
from trafficrank.session import materialize


def label_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the language found into ``lang``, and drop documents without any.

    The model learns from a sample of the documents that come with a language.
    Whole rows go through it, so none has to be shuffled to meet its language.
    """
    rows = docs.filter("doc_id IS NOT NULL").select("text", F.struct(*docs.columns).alias("row"))
    found = identify(rows, learn_languages(docs), keep="row").filter(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sources share out of every text, and drop documents that
    held nothing else."""
    cleaned = remove_spread_lines(docs)
    cleaned = cleaned.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    kept = materialize(near_duplicates(docs).filter("doc_id = component_id").groupBy("doc_id").count())
    once = docs.join(kept.filter("count = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.filter("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).select(docs.columns)


def remove_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return without_test_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of power-of-two lengths, each of one document."""
    return pack(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("language", label_language),
    ("boilerplate", remove_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark items", remove_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
