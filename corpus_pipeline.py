"""From raw documents to packed training sequences, stage by stage.

STAGES lists the stages in order.  Each takes (spark, docs, folder of the corpus tables) and
returns what it keeps, with the columns of docs; the last returns places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarehouse.llm import decontamination, language_id, line_dedup, packing, simhash
from shopwarehouse.session import new_run_folder


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language: those without any letter go.  A missing lang is filled in."""
    model = language_id.learn(language_id.sample_texts(docs))
    if not model.languages:
        return docs
    # Exploding an array of one keeps Spark from identifying each text twice, for the filter and for the result.
    found = F.explode(F.array(language_id.identify(F.col("text"), model)))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where(F.col("found.lang") != language_id.UNDETERMINED).select(
        F.col("row").withField("lang", F.coalesce("row.lang", "found.lang")).alias("row")).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those of which nothing is left go."""
    found = line_dedup.dedup_lines(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("n_removed") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars")))
    return found.where("n_removed = 0 or n_removed < n_lines").select(row.alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates: the first with the least doc_id.  Null is the least only if no other is there."""
    folder = new_run_folder(spark, "near-dedup")
    # Rows get a number here, as doc_id may be null or repeated.
    docs.select(F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    groups = simhash.near_duplicates(rows.select("at", "row.text"), "at")
    places = rows.select("at", F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "at").alias("place"))
    first = groups.join(places, "at").groupBy("component").agg(F.min("place").alias("place")).select("place.at")
    return rows.join(first.hint("shuffle_hash"), "at", "left_semi").select("row.*")


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(~decontamination.is_contaminated(F.col("found"))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every document's tokens in sequences."""
    return packing.pack(packing.document_lengths(docs))


STAGES = [
    ("language_id", identified),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each result written to the work folder and read back."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
