"""Prepare a corpus for language-model training in five stages, each written and read again.

Quality rules drop unfit documents, repeated runs of lines are cut, one document of each group of
near-duplicates stays, documents that hold benchmark passages go, and what is left becomes piece ids.
Ids may be missing or repeated: each row is judged by its own id and content.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksnap.llm.decontamination import contamination
from ticksnap.llm.quality_rules import quality_rules
from ticksnap.llm.repeated_lines import drop_repeated_lines
from ticksnap.llm.sentencepieces import encode_documents
from ticksnap.llm.simhash import simhash_groups
from ticksnap.session import new_run_dir
from ticksnap.sources.tables import read_table


def _piece_model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def _keyed(docs: DataFrame) -> DataFrame:
    """``row_key``, ``text``, ``lang`` and the whole ``row`` of each document.

    The key is never null: the id (missing ones sort last) and a digest of all columns. Only rows that are
    equal in every column share a key. Columns of ``docs`` may have any names; ``lang`` may be missing.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    content = F.xxhash64(*[x for c in columns for x in (c.isNull(), c)])
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), content.alias("content"))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    return docs.select(key.alias("row_key"), "text", lang, F.struct(*columns).alias("row"))


def fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _keyed(docs)
    kept = quality_rules(rows.drop("row"), _piece_model(), id_col="row_key").where("kept").select("row_key")
    return rows.join(kept, "row_key", "left_semi").select("row.*")


def documents_without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without later copies of repeated runs of lines; ``n_chars``, if there, follows the text."""
    cut = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select([f"`{c}`" for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, with the smallest id, of each group of near-duplicates; rows loaded twice are such a group."""
    rows = _keyed(docs)
    first = simhash_groups(rows, id_col="row_key").where("row_key = component_id").select("row_key")
    return rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows = _keyed(docs)
    leaked = contamination(rows, read_table(spark, sf_dir, "benchmark"), id_col="row_key").where("contaminated").select("row_key")
    return rows.join(leaked, "row_key", "left_anti").select("row.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id and piece ids."""
    return encode_documents(docs, _piece_model())


STAGES = [
    ("quality rules", fit_documents),
    ("line dedup", documents_without_repeated_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
