"""Queries that run the corpus operators with production settings over the full tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.jaccard import near_duplicates
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import plan_source_mix
from tillhouse.llm.neighbours import build_index
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.substrings import remove_repeated_spans
from tillhouse.llm.tokens import tokenize_and_chunk
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.llm.words import normalise_whitespace
from tillhouse.operators.sequences import with_row_number

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
QUERY_ID_STEP = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, 3)


def train_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's ``labels`` table, holding out a third of the ids for evaluation."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(
            ~_is_toxicity_holdout()
        ),
    )


def assign_cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3, 1, ... to sources in code point order, nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(),
        [],
        [F.isnull("source"), "source"],
        "place",
    )
    return sources.selectExpr("source", "(place - 1) % 3 + 1 AS weight")


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_chunk(
        documents, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, capped at three epochs."""
    documents = read_table(spark, folder, "documents")
    return plan_source_mix(documents, assign_cyclic_weights(documents))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    documents = read_table(spark, folder, "documents")
    scored = score_toxicity(documents, train_toxicity_model(documents, folder))
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for ten approximate nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of 20 or more words, returning word counts, spans and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, folder, "documents"))
    digest = F.sha2(F.trim(normalise_whitespace("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "spans"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
