"""Queries that run each operator on a corpus directory, with the signature `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm.bounds import broadcast_if_small
from cardloom.llm.bpe import resolve_tokenizer_path
from cardloom.llm.corpus import read_corpus
from cardloom.llm.decontamination import find_contamination
from cardloom.llm.language_id import fit_profiles, identify_language
from cardloom.llm.lexicon_learning import learn_lexicon
from cardloom.llm.lm_scoring import cross_entropy_difference
from cardloom.llm.near_duplicates import find_near_duplicates
from cardloom.llm.packing import pack_documents, with_checksums
from cardloom.llm.pii import find_pii
from cardloom.llm.pii_patterns import PATTERNS
from cardloom.llm.pii_training import fit_pii_tagger
from cardloom.llm.quality import assess_quality
from cardloom.llm.token_counts import count_tokens
from cardloom.llm.toxicity import score_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces_df = pack_documents(
        read_corpus(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return with_checksums(pieces_df).drop("token_ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with one of five folds held out."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    profiles = fit_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and distance from its group baseline."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = assess_quality(read_corpus(spark, data_dir))
    distance = F.round("distance", 4).alias("distance")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", distance)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's loss under a high-quality text model minus its corpus model loss."""
    high_quality_df = (
        read_corpus(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
    )
    docs = read_corpus(spark, data_dir).join(
        broadcast_if_small(high_quality_df.distinct()), "doc_id", "left"
    )
    return cross_entropy_difference(docs, F.col("quality") == 1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a lexicon learned with one of four folds held out."""
    held_out = _in_fold(2, of=4)
    docs = read_corpus(spark, data_dir)
    labels_df = (
        read_corpus(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    lexicon = learn_lexicon(
        docs.join(broadcast_if_small(labels_df.distinct()), "doc_id")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-verified ones."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_verified(kind: str) -> Column:
        return F.size(F.filter(verified_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_corpus(spark, data_dir)
    verified_spans = F.filter("spans", lambda span: span["proven"])
    return find_pii(docs, fit_pii_tagger(docs)).select(
        "doc_id",
        *(count_verified(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(serialize_spans(verified_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
