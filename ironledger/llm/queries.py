"""The corpus operators with production settings, on the tables of one folder.

Each function takes ``(spark, root)``; ``root`` holds one ``<table>.parquet`` per table.
``TOKENIZER_DIR`` names the folder of vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.llm import (decontamination, language_model, licenses, near_duplicates, packing, quality_rules,
                            token_files, toxicity, url_filter, vector_search)
from ironledger.llm.storage import shared_folder, stored
from ironledger.sources.tables import table_path

END_ID = 2
TOXIC = 0.3
#: Host, path and verdict of each URL rule.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(by: int):
    return F.crc32(F.col("doc_id").cast("string")) % by


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    """The toxicity model of a folder's labels; a quarter of the documents is held out."""
    labels = (_table(spark, root, "labels").where(_id_remainder(4) != 2)
              .select("doc_id", F.col("toxic").alias("label")))
    return toxicity.train(_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being toxic, and whether that is enough to act on."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, root)).select(
        "doc_id", (_id_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items of which a document holds half or more, in any order."""
    return decontamination.leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text measures and whether they are usual for its language and source."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(stored(quality_rules.text_measures(docs).drop("text"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents name or quote."""
    return licenses.licences(_table(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    files = token_files.write_token_files(_table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"),
                                          shared_folder(spark), END_ID)
    return token_files.read_token_files(files)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the URL rules and the page's aliases."""
    pages = _table(spark, root, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = url_filter.judge_urls(pages.select("url"), url_filter.page_links(pages), rules)
    return (pages.select("page_id", F.col("url").alias("_url"))
            .join(verdicts, F.col("_url").eqNullSafe(F.col("url")), "left")
            .select("page_id", "host", "path", "rule", "verdict"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), end_id=END_ID)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same text, and the one of each that is kept."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each text's log10 probability; a tenth of the documents is held out of training."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = language_model.score_documents(docs, docs.where(_id_remainder(10) != 0))
    return scored.select("doc_id", (_id_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
