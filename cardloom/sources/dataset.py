"""Read-only access to plain Parquet tables, stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import schemas
from cardloom.runtime.folders import Folder
from cardloom.runtime.sizing import get_scan_capacity_bytes

TABLES = {
    "raw_transactions": schemas.PROFILE_A.columns,
    "raw_transactions_b": schemas.PROFILE_B.columns,
    "topic_messages": schemas.MESSAGES,
    "csv_records": schemas.CSV_RECORDS,
    "feature_history": schemas.CUMULATIVE.columns,
    "quarter_feature_history": schemas.QUARTERLY.columns,
    "feature_requests": schemas.FEATURE_REQUESTS,
}
_UNPARSED_TABLES = ("topic_messages", "csv_records")
_MIN_REPARTITION_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    read_fn = read_for_parsing if name in _UNPARSED_TABLES else read_parquet
    return read_fn(spark, table_path(data_dir, name), TABLES[name])


def is_parquet(path: str) -> bool:
    """Return whether the path names a plain Parquet table, either a file or a directory."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(
    spark: SparkSession, path: str, columns: schemas.ColumnTypes
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


def read_for_parsing(
    spark: SparkSession, path: str, columns: schemas.ColumnTypes
) -> DataFrame:
    """Read Parquet, repartitioning if too few row groups would leave most cores idle.

    Parsing text costs much more per row than this shuffle.
    """
    df = read_parquet(spark, path, columns)
    if (
        not _MIN_REPARTITION_BYTES
        < Folder(spark, path).size()
        < get_scan_capacity_bytes(spark)
    ):
        return df
    num_cores = spark.sparkContext.defaultParallelism
    num_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if 2 * num_nonempty_partitions < num_cores else df
