"""Schemas and reader for the tables in a corpus directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.sources.dataset import read_for_parsing, read_parquet, table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    reader = read_for_parsing if table_name == "documents" else read_parquet
    return reader(spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name])
