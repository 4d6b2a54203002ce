"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage reads the previous stage's output from the shared checkpoint directory, so losing an
executor never recomputes an earlier stage. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardloom.llm.bpe import resolve_tokenizer_path
from cardloom.llm.corpus import read_corpus
from cardloom.llm.decontamination import drop_contaminated
from cardloom.llm.near_duplicates import drop_near_duplicates
from cardloom.llm.packing import pack_documents, with_checksums
from cardloom.llm.pii import redact_pii
from cardloom.llm.pii_training import fit_pii_tagger
from cardloom.llm.quality import drop_low_quality
from cardloom.llm.queries import PACKING_TOKENIZER
from cardloom.runtime.scratch import materialize, scratch_scope
from cardloom.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` to match. No rows are dropped."""
    return redact_pii(docs, fit_pii_tagger(docs), length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks and pack them into 4,096-token sequences."""
    return with_checksums(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir` and return the retained documents' packed chunks."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
