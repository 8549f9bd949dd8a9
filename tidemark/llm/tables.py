"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return select_known_columns(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), table_name
    )


def select_known_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns in ``COLUMNS[table_name]`` that are present in ``df``."""
    return df.select(
        *(column for column in COLUMNS[table_name] if column in df.columns)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few input files to use every core."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if len(docs.inputFiles()) < parallelism
        else docs
    )
