"""Queries that run each operator on the full ``documents``, ``embeddings`` or ``pages`` table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    byte_bpe,
    embeddings,
    language,
    licenses,
    mixing,
    near_duplicates,
    passages,
    token_shards,
    url_filter,
)
from gridcast.llm.fingerprints import Fingerprinter
from gridcast.llm.url_filter import ALLOW, BLOCK, Rule
from gridcast.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path, defaulting to the local directory in the ``TOKENIZER_DIR`` env variable."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component and whether it is kept."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shard_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, read them back and return each document's token stream offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    shard_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_shards.write_shards(
        documents, shard_dir, tokenizer_path, END_OF_DOCUMENT, by_word=True
    )
    reloaded_df = token_shards.read_documents(spark, shard_dir)
    return reloaded_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint for estimating pairwise similarity."""
    return (
        Fingerprinter()
        .with_fingerprint(read_table(spark, data_dir, "documents"))
        .select("doc_id", "fingerprint")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and return each document's remaining text and removed spans."""
    return passages.remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses whose text or notice appears in each document."""
    return licenses.detect_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a quarter of the documents held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.fit(documents.filter(~F.col("held_out")))
    return language.identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's position in the link graph."""
    return url_filter.classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in an evenly interleaved mix with dominant sources capped."""
    return mixing.balance_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source")
    )
