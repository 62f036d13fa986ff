"""Corpus jobs over a folder of tables: ``job(spark, base)`` reads ``<base>/<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.llm.centroids import cluster_vectors
from stakeline.llm.extract import extract_pages
from stakeline.llm.lattice import near_vectors
from stakeline.llm.likelihood import judge_texts
from stakeline.llm.mixing import sample_to_targets
from stakeline.llm.pieces import encode_pieces
from stakeline.llm.quality import QualityModel, fit_quality, score_quality, statistics_of
from stakeline.llm.secret_scan import find_secrets
from stakeline.llm.simhash import near_duplicates
from stakeline.llm.suffixes import repeated_passages
from stakeline.llm.token_store import read_documents, store_texts
from stakeline.llm.urls import judge_urls, url_path
from stakeline.session import scratch_dir
from stakeline.sources.staging import staged
from stakeline.sources.tables import read_table


def trusted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Ids of all documents labelled as good and not toxic."""
    return read_table(spark, base, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Word and repetition counts of every document and whether it reads like the trusted documents."""
    return judge_texts(read_table(spark, base, "documents"), trusted_documents(spark, base))


def quality_fold() -> Column:
    """One of four folds by the checksum of the document's id; labels of fold 2 are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 4


def fitted_quality(spark: SparkSession, base: str, docs: DataFrame | None = None, statistics: DataFrame | None = None) -> QualityModel:
    """The quality classifier, fitted on the labelled rows of ``docs`` or of their ``statistics``, but for the held-out fold."""
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").cast("int").alias("label")).where(quality_fold() != 2)
    if statistics is None:
        statistics = statistics_of(docs.where(quality_fold() != 2))
    return fit_quality(staged(statistics.join(labels, "doc_id"), "labelled-statistics"), quality_fold() == 3)


def quality_scores(spark: SparkSession, base: str, least: float = 0.7) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score and predicted (1 from ``least`` on)."""
    found = staged(statistics_of(read_table(spark, base, "documents")), "text-statistics")
    return score_quality(found, fitted_quality(spark, base, statistics=found)).select(
        "doc_id", F.coalesce(quality_fold() == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document over four-word shingles, and its group of near copies (4 bits)."""
    return near_duplicates(read_table(spark, base, "documents"), shingle=4, distance=4)


def tokenized_documents(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back.

    ``model`` is the path of a SentencePiece model; it defaults to the one in the folder that ``TOKENIZER_DIR`` names.
    """
    return encode_pieces(read_table(spark, base, "documents"), model_bytes(model))


def model_bytes(path: str | None = None) -> bytes:
    """The serialized SentencePiece model at ``path``, read where the job starts and shipped with its tasks."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, forms, comments and other page furniture."""
    return extract_pages(read_table(spark, base, "pages"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.98."""
    return near_vectors(read_table(spark, base, "embeddings"))


URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page's url by rules, else by the labels of pages under the same path template.

    A page is known if the last number of its path is the id of a labelled document.
    """
    pages = read_table(spark, base, "pages")
    number = F.regexp_extract(url_path(F.col("url")), r"(\d{1,18})[^/\d]*/?$", 1).try_cast("long")
    labels = read_table(spark, base, "labels").where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    known = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").groupBy("page_id").agg(F.max("bad").alias("bad"))
    return judge_urls(pages, URL_RULES, known)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document to stay in a mixture of balanced sources, languages and topics."""
    return sample_to_targets(read_table(spark, base, "documents"))


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in documents: masked token, its hash, the words before it and the forest's probability."""
    found = find_secrets(read_table(spark, base, "documents"))
    masked = F.concat(F.left("token", F.lit(4)), F.lit("..."))
    return found.select("doc_id", masked.alias("masked"), F.sha2("token", 256).alias("sha256"), F.length("token").alias("length"), "before", "probability")


def repeated_document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, as word ranges per document."""
    return repeated_passages(read_table(spark, base, "documents"))


def stored_tokens(spark: SparkSession, base: str, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Writes the ids of all documents to a token store and reads it back: place, length and checksum of each document.

    ``tokenizer`` is the path of a ``tokenizers`` model that drops white space; it defaults to the one in the folder
    that ``TOKENIZER_DIR`` names.  ``out`` is a new folder for the store, by default one below the checkpoint folder.
    """
    model = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    store = out or scratch_dir(spark, "token-store")
    store_texts(read_table(spark, base, "documents"), model, 1, store)
    return read_documents(spark, store).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def clustered_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every embedding after three rounds over 16 centroids, in exact integers, with the clusters' inertia."""
    return cluster_vectors(read_table(spark, base, "embeddings"))
