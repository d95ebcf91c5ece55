"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm import (
    embeddings,
    language,
    licenses,
    minhash,
    mixing,
    ngrams,
    pieces,
    quality,
    repeats,
    toxicity,
)
from tillhouse.llm.frames import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, capped at 2 epochs."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    mixed = mixing.with_repetitions(docs, plan)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on removing 50-byte substrings found in an earlier document."""
    deduped = repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's toxicity probability, holding out 20% of labels from training."""
    held_out = _in_fold(0, of=5)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(docs, labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexity and pass/fail flag, using a corpus-fitted model."""
    docs = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, ngrams.fit_ngram_model(docs))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license phrases and notices."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document with merge dropout and check that the tokens decode to its text."""
    model = pieces.PieceModel.load()
    encoded = pieces.encode_pieces(read_table(spark, data_dir, "documents"), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
        "token_ids",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, at 75% similarity of five-word shingles."""
    return minhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every vector to a near-duplicate group within its label, at 0.98 cosine similarity."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
