"""Jobs over a folder of landed tables, one per operator of this subpackage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.bpe import encode_documents
from riskpanel.llm.language import fit_languages, identify_languages
from riskpanel.llm.mixing import mix_sources
from riskpanel.llm.near_duplicates import near_duplicates
from riskpanel.llm.quality import fit_quality, score_quality
from riskpanel.llm.quality_rules import fit_rules, judge, measure, vote
from riskpanel.llm.sampling import fold
from riskpanel.llm.sharding import shuffle_into_shards
from riskpanel.llm.token_files import read_token_files, write_token_files
from riskpanel.llm.topk import top_k
from riskpanel.llm.vector_duplicates import near_duplicate_vectors
from riskpanel.llm.vectors import usable
from riskpanel.llm.whitening import fit_whitening, on_grid, whiten
from riskpanel.session import materialize, read_table, scratch_path

#: Texts that score lower count as bad.
LEAST_QUALITY = 0.3
SHARDS = 24
#: Id that ends each document in token files.
END_ID = 1


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    coded = encode_documents(read_table(spark, root, "documents"), tokenizer_file())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and report each as it is read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file(), END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that a fifth of the labels is held out from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_quality(docs, read_table(spark, root, "labels").filter(~held_out))
    # only the id and the score leave the tasks
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into shards of equal counts."""
    placed = shuffle_into_shards(read_table(spark, root, "documents").select("doc_id", "text"),
                                 SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with weighted sources takes from every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source",
                                    "epochs")


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model that a quarter of the labels is held out from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five rows with the highest integer inner product for every fiftieth vector."""
    table = read_table(spark, root, "embeddings").filter(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.select("vec_id", whole.alias("vector"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def vector_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every embedding."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules together keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    voted = materialize(vote(measure(docs)).drop("text"))
    return judge(voted, fit_rules(voted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "probability")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Up to 16 uncorrelated components of every embedding, strongest first, one a row."""
    table = read_table(spark, root, "embeddings").filter(usable(F.col("embedding"))) \
        .select("vec_id", on_grid(F.col("embedding"), 64, 1_000_000).alias("x"))
    model = fit_whitening(table, "x", most=16)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(table, "x", model) \
        .select("vec_id", F.col("deviation").cast("long").alias("deviation"),
                F.posexplode("whitened").alias("place", "whitened")) \
        .select("vec_id", (F.col("place") + 1).alias("component"),
                F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(explained, "place").alias("explained"),
                F.lit(model.identity_error).alias("identity_error"))
