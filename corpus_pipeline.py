"""Pipeline from raw documents to the token ids of a cleaned, deduplicated and balanced training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` schema; extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import byte_bpe, language, mixing, near_duplicates, passages
from gridcast.llm.queries import BYTE_RANKS, read_table, tokenizer_file
from gridcast.scratch import Succession

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, contains no letters, or has an ambiguous language.

    The language model is fitted on the labelled documents. Documents are not dropped for a missing label, and if
    none are labelled, none are treated as ambiguous.
    """
    docs_with_letters = docs.select(OUTPUT_COLUMNS).filter(
        F.col("text").rlike(r"\p{L}")
    )
    return (
        language.identify_languages(docs_with_letters, language.fit(docs))
        .filter(~F.col("ambiguous"))
        .select(OUTPUT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, with one row per id. Rows with no id or no words are kept."""
    return near_duplicates.remove_near_duplicates(docs.select(OUTPUT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, update ``n_chars``, and drop documents that become empty.

    Rows with no passages removed, such as those with a null id or text, are returned unchanged.
    """
    is_unchanged = F.col("removed_words") == 0
    deduplicated = passages.remove_duplicate_passages(
        docs.select(OUTPUT_COLUMNS)
    ).filter(is_unchanged | (F.col("text") != ""))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return deduplicated.withColumn("n_chars", n_chars).select(OUTPUT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cap each source at twice the mean source size, and return the selected documents in mix order.

    Null is treated as a separate source, and every row counts as one document regardless of its id and text.
    """
    return (
        mixing.balance_sources(docs.select(OUTPUT_COLUMNS))
        .filter("in_mix")
        .orderBy("position")
        .select(OUTPUT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and flag whether it round-trips. Null text is treated as empty."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS))
    return byte_bpe.round_trip(docs.select(OUTPUT_COLUMNS), ranks).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "decodes_exactly"
        ),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = Succession("corpus")
    for _, stage in STAGES:
        docs = checkpointer.replace(stage(spark, docs, sf_dir))
    return docs
