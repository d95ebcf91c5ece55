"""Convert raw documents to training tokens: filter by language, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve the input columns. Handling of null, empty and duplicate rows is
defined by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, length, lit

from tillhouse.llm import language, minhash, mixing, pieces, repeats
from tillhouse.llm.frames import read_table, materialize
from tillhouse.llm.queries import SOURCE_WEIGHTS


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to a language in the ``lang`` column."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return minhash.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each shared passage from all but its first document and recompute ``n_chars``."""
    return repeats.strip_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words."""
    plan = mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    return mixing.mix_documents(docs, plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, encoded with BPE-dropout."""
    encoded_df = pieces.encode_pieces(docs, pieces.PieceModel.load())
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens.alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
