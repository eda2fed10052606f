"""From raw documents to token ids, in stages that are written one after another.

Each stage takes (spark, documents, tables_dir) and returns documents again, the last one their
token ids.  A stage reads what the one before it wrote, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.llm import bpe, decontaminate, jaccard, lines, quality
from countwise.llm.queries import vocabulary_path
from countwise.llm.tables import written
from countwise.sources.tables import read_table


def good_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Without documents that break a quality rule."""
    return quality.keep_good(documents)


def original_lines(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Without lines that recur from earlier documents; near duplicates of one are marked as copies."""
    return lines.without_repeated_lines(documents)


def distinct_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    if "copy_of" in documents.columns:
        documents = documents.where("copy_of IS NULL").drop("copy_of")
    return jaccard.keep_one_of_each_group(documents)


def clean_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Without documents that hold a benchmark item."""
    return decontaminate.without_leaks(documents, read_table(spark, tables, "benchmark"))


def token_ids(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids: doc_id, ids (little-endian, 32 bits each), n_tokens."""
    return bpe.encode(documents, vocabulary_path())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", original_lines),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table documents."""
    documents = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        documents = written(stage(spark, documents, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, tables)
