"""The operators of this package over the tables of a folder.

Each function takes (spark, folder) and returns one row for every row of its
table, with digests in place of long results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.collocations import collocations
from trafficrank.llm.decontamination import verbatim_matches
from trafficrank.llm.language_id import identify, learn_languages
from trafficrank.llm.lexical_search import build_index, search
from trafficrank.llm.line_dedup import remove_spread_lines
from trafficrank.llm.line_frequency import judge_lines
from trafficrank.llm.near_duplicates import near_duplicates
from trafficrank.llm.packing import pack
from trafficrank.llm.substring_dedup import remove_repeats
from trafficrank.llm.token_files import read_token_files, write_token_files
from trafficrank.llm.tokens import default_tokenizer
from trafficrank.llm.toxicity import learn_toxicity, score_toxicity
from trafficrank.llm.url_filter import judge_urls
from trafficrank.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and which items."""
    found = verbatim_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100-byte strings from before it."""
    return remove_repeats(_table(spark, folder, "documents"), with_text=False)


def _fold(count: int):
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter is held out from learning."""
    documents = _table(spark, folder, "documents")
    model = learn_languages(documents.filter(_fold(4) != 2))
    found = identify(documents, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a third is held out from learning."""
    documents = _table(spark, folder, "documents")
    model = learn_toxicity(documents, _table(spark, folder, "labels").filter(_fold(3) != 1))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    pages = judge_urls(_table(spark, folder, "pages").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the documents lies in training sequences."""
    return pack(_table(spark, folder, "documents"), default_tokenizer())


def lines_across_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that ten or more sources share."""
    cleaned = remove_spread_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "removed_lines", F.length("text").cast("long").alias("n_chars"), "text")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and common lines of each document, whether it is kept, and how
    long its text is without common lines."""
    judged = judge_lines(_table(spark, folder, "documents"))
    return judged.withColumn("left_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).drop("text")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids to files and describe what they hold."""
    path = fresh_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_files(spark, path, with_ids=False)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together best."""
    return collocations(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents, and find the best ones for each benchmark item."""
    path = fresh_folder(spark, "search-index")
    build_index(_table(spark, folder, "documents"), path)
    return search(spark, path, _table(spark, folder, "benchmark"))
