"""Ready-to-run corpus jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import bpe, decontaminate, forest, jaccard, languages, licenses, lines, pages, pseudonyms, quality
from countwise.sources.tables import read_table

#: The vocabulary file in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Setting that holds the key of the pseudonyms.  Spark hides settings with "secret" in their name from its logs.
KEY_SETTING = "spark.countwise.pseudonyms.secret"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(read_table(spark, tables, "pages"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line with its class of equal or nearly equal lines and the number of different texts in it."""
    return lines.line_classes(read_table(spark, tables, "documents")).drop("text_hash", "size")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to nine tenths."""
    return jaccard.near_duplicate_groups(read_table(spark, tables, "documents"), size=3, percent=90)


def distinct_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to four fifths; the first of each group is kept."""
    groups = forest.near_duplicate_texts(read_table(spark, tables, "documents"), size=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    documents = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.learn(documents.where(~held_out))
    return languages.predict(documents, model).withColumn("held_out", held_out)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices and identifiers of every document."""
    return licenses.license_scan(read_table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    judged = quality.judge(read_table(spark, tables, "documents"))
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         "base_failed", "kept")


def pseudonymous_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data.  Without a key in the settings a new
    one is drawn, so that values are linked within this result only."""
    documents = read_table(spark, tables, "documents")
    return pseudonyms.pseudonymise(documents, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that hold benchmark items, also re-worded in their values."""
    return decontaminate.leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to."""
    return bpe.round_trip(read_table(spark, tables, "documents"), vocabulary_path())
