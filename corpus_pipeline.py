"""From raw documents to token ids: quality, language, duplicates, mix, encoding.

Each stage takes the documents that the one before kept.  ``run`` writes every stage as Parquet to
the shared folder and reads it back, so a lost executor never costs more than the current stage.
Every stage takes nulls in any column, repeated rows and ids, further columns and an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.bpe import encode_documents
from riskpanel.llm.language import UNDETERMINED, fit_languages, identify_languages
from riskpanel.llm.mixing import mix_sources
from riskpanel.llm.near_duplicates import near_duplicates
from riskpanel.llm.quality import fit_quality, score_quality
from riskpanel.llm.queries import LEAST_QUALITY, tokenizer_file
from riskpanel.session import read_table, scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a null text counts as empty."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs.select(COLUMNS), model).filter(F.col("score") >= LEAST_QUALITY) \
        .select(COLUMNS)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with the predicted one where ``lang`` is null.

    Texts without a letter go.  If no document has a ``lang`` to learn from, the others stay as they
    are.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.select(COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs.select(COLUMNS), model) \
        .filter(F.col("lang_pred") != UNDETERMINED) \
        .withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Each row gets a key of its own, so a text is never dropped because another row has its
    ``doc_id``, or none.  Texts without a word have no duplicates and are all kept.
    """
    path = scratch_path(spark, "keyed-documents")
    docs.select(COLUMNS).withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    dropped = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")) \
        .filter("not kept").select(F.col("doc_id").alias("key"))
    return keyed.join(dropped, "key", "left_anti").select(COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix with weighted sources takes them; null is a source too."""
    return mix_sources(docs.select(COLUMNS)).filter("epochs > 0") \
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("epochs")))).select(COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of each document as little-endian unsigned 32-bit integers, and their number.

    A null text counts as empty and has none.
    """
    return encode_documents(docs, tokenizer_file(), decoded=False).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_texts),
    ("language ID", known_languages),
    ("near duplicates", one_per_group),
    ("source mix", mixed_sources),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
