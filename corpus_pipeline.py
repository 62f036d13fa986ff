"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, base)``, works on every row that the stage before it kept, and returns a DataFrame.  All
but the last return the columns of the documents table, so stages can be run, skipped or replaced one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.llm.jobs import fitted_quality, model_bytes
from stakeline.llm.mixing import described, draw, mixing_rates, topic_of, with_probability
from stakeline.llm.pieces import encode_pieces
from stakeline.llm.quality import keep_good
from stakeline.llm.secret_scan import redact_secrets
from stakeline.llm.simhash import near_duplicates
from stakeline.sources.staging import staged
from stakeline.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, fitted_quality(spark, base, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep exactly one row of each group of near copies: the one with the smallest id, rows without an id last.

    Rows with equal ids are told apart by a hash of their columns, and equal rows by their place.
    """
    order = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("hash"), F.monotonically_increasing_id().alias("place")
    )
    rows = staged(docs.select(F.struct(*docs.columns).alias("row"), order.alias("order")), "numbered-documents")
    groups = near_duplicates(rows.select("order", "row.text"), key="order", shingle=4, distance=4)
    copies = groups.where("order.place != component_id.place").select("order.place")
    return rows.join(copies, rows["order.place"] == copies["place"], "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sample documents so that sources and languages come closer to equal shares of the tokens."""
    rates = mixing_rates(described(docs))
    whole = docs.select(F.struct("*").alias("row"), "source", "lang", topic_of(F.coalesce("text", F.lit(""))).alias("topic"))
    return with_probability(whole, rates).where(draw(F.col("row.doc_id")) < F.col("probability")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Piece ids of every text, checked by decoding them."""
    return encode_pieces(docs, model_bytes())


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_copies),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the documents table; each result is written to the checkpoint folder and read again."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
