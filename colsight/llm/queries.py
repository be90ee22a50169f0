"""Queries that run each operator on a full table of a data directory with production settings.

A data directory holds `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.llm.embedding_dedup import near_duplicate_vectors
from colsight.llm.extraction import extract_text
from colsight.llm.language import LanguageModel, fit_language_model
from colsight.llm.mixing import MixPlan, plan_mix
from colsight.llm.neighbors import nearest_neighbors
from colsight.llm.packing import pack_documents
from colsight.llm.quality import (
    Ranker,
    fit_from_grades,
    quality_score,
    compute_quantile_cutoff,
)
from colsight.llm.simhash import find_near_duplicates
from colsight.llm.token_files import read_tokens, write_tokens
from colsight.llm.tokens import Encoder
from colsight.llm.toxicity import fit_toxicity_model
from colsight.sources.portal import load_table
from colsight.workspace import new_scratch_path, save

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.95
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
SEQUENCE_TOKENS = 1024


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    docs = load_table(spark, data_dir, "documents")
    clusters = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, scaled so the corpus quantile cutoff maps to 0.3."""
    docs = load_table(spark, data_dir, "documents")
    ranker = train_quality_ranker(docs, load_table(spark, data_dir, "labels"))
    strengths = save(docs.select("doc_id", ranker.strength().alias("strength")))
    cutoff = compute_quantile_cutoff(strengths, F.col("strength"), ranker.poor_share)
    score = quality_score(F.col("strength"), cutoff, MIN_QUALITY)
    return _predict_with_threshold(strengths, held_out(5, 0), score, MIN_QUALITY)


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = _load_encoder(spark, tokenizer_dir, "word_bpe_49k.json", end_id=2)
    write_tokens(load_table(spark, data_dir, "documents"), encoder, output_dir)
    return (
        read_tokens(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 1,024-token sequences."""
    return build_packed_pieces(load_table(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate cluster, marking the minimum id as `kept`."""
    clusters = near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its posterior probability."""
    docs = load_table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id", held_out(5, 0), train_language_model(docs).predict().alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    assignments = plan_weighted_mix(
        load_table(spark, data_dir, "documents")
    ).assignments()
    return assignments.withColumn("taken", F.col("size") * F.size("draws")).drop(
        "draws"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is at least 0.7."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, labels.filter(~held_out(3, 1)))
    return _predict_with_threshold(docs, held_out(3, 1), model.score(), MIN_TOXICITY)


def held_out(num_folds: int, eval_fold: int) -> Column:
    """Return whether `doc_id` hashes to the evaluation fold; null ids belong to no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % num_folds).eqNullSafe(eval_fold).alias("held_out")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on an 80% split of the documents."""
    return fit_language_model(
        docs.filter(F.col("doc_id").isNotNull() & ~held_out(5, 0))
    )


def train_quality_ranker(docs: DataFrame, labels: DataFrame) -> Ranker:
    """Train the ranker on an 80% split of the quality labels."""
    return fit_from_grades(docs, labels.filter(~held_out(5, 0)), "quality")


def plan_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 and at most 3 epochs."""
    return plan_mix(docs, weight=F.col("source_rank") % 3 + 1, share=1.0, max_epochs=3)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences; return the pieces with token ids and checksums."""
    encoder = _load_encoder(
        docs.sparkSession, tokenizer_dir, "byte_bpe_50k.json", end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, encoder, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _load_encoder(
    spark: SparkSession, folder: str | None, name: str, end_id: int
) -> Encoder:
    return Encoder(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id
    )


def _predict_with_threshold(
    df: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = df.select("doc_id", is_held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
