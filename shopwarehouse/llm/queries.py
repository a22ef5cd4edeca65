"""Corpus jobs: each takes a session and the folder holding the corpus tables.

``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality) and ``pages`` (page_id, url, html) are Parquet tables in that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarehouse.llm import (decontamination, filter_audit, katz, language_id, line_dedup, main_text, packing, passages, personal_data, quality, secrets,
                               simhash)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, 0 to folds - 1, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside fold 2 of 4."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.learn(language_id.sample_texts(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = _table(spark, root, "documents")
    model = quality.train(docs, _table(spark, root, "labels"))
    return docs.select("doc_id", quality.assess(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark windows, and the items they come from."""
    found = decontamination.find_passages(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    items = F.array_join(F.array_sort("found.items"), ",")
    return found.select("row.doc_id", "found.n_words", decontamination.words_hit(F.col("found")).alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), decontamination.is_contaminated(F.col("found")).alias("contaminated"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in pieces of at most one sequence, and each piece's place in a packed sequence."""
    pieces = packing.document_pieces(_table(spark, root, "documents").select("doc_id", "text"))
    return packing.pack(pieces.select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the least doc_id that it is linked to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", main_text.extract(F.col("html"), main_text.train()).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, and the terms that give it away."""
    return _span_report(personal_data.personal_data(_table(spark, root, "documents")), list(personal_data.PATTERNS))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Per document: number of spans of each kind, a digest of these, and all spans as text."""
    spans = F.col("spans")

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: assigned passwords, access keys, long hexadecimal strings and tokens with a checksum."""
    docs = _table(spark, root, "documents")
    return _span_report(docs.select("doc_id", secrets.find_secrets(F.col("text")).alias("spans")), ["assign", "access", "hex"])


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per language, in every order in which they can be applied."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one, or it itself, has already shown."""
    found = line_dedup.dedup_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document because their passage has stood earlier, and a digest of those kept."""
    return passages.dedup_passages(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a backoff model of the documents outside fold 0 of 10."""
    return katz.score_documents(_table(spark, root, "documents"), F.coalesce(_fold(10) != 0, F.lit(True)))
