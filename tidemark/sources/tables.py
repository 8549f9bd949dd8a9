"""Read input tables with their declared schemas, and read and write plain output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.columns import require_columns
from tidemark.session import run_concurrently
from tidemark.sources.folders import Folder

SCHEMAS = {
    "daily_bars": (
        "symbol string, ts date, open double, high double, low double, close double, adj_close double, "
        "volume bigint, fetched_at timestamp_ntz"
    ),
    "intraday_bars": (
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, "
        "received_at timestamp_ntz"
    ),
    "signals": "symbol string, ts date, signal int, regime_label string, issued_at timestamp_ntz",
    "book_entries": (
        "book_id bigint, ts date, position double, returns double, trade_cost double, booked_at timestamp_ntz"
    ),
    "cache_files": "file_name string, written_at timestamp_ntz, content string",
    "run_configs": (
        "run_id bigint, ticker string, start_date string, end_date string, model_type string, allow_short boolean, "
        "bear_exit boolean, cost_per_trade double, confirmation_bars int, plan_id bigint, force_download boolean"
    ),
    "allocation_plans": "plan_id bigint, regime_label string, fraction double",
    "regime_models": (
        "model_id bigint, cluster_no int, feature string, feature_mean double, feature_scale double, centre double"
    ),
}

_CSV_OPTIONS = {"header": True, "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue, a quoted empty string would be read back as null.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Spark would silently fill missing columns with nulls, so the stored columns are validated first.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, f"The table {path}")
    return df


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back, so that ``df`` is computed only once.

    The output is staged and moved into place only after the write completes and ``check`` passes, so a failure
    leaves the existing table intact. Raises ``FileExistsError`` if the folder holds something other than a table.
    CSV output includes a header and preserves leading and trailing whitespace.
    """
    target = Folder(df.sparkSession, path)
    if not target.has("_SUCCESS") and not all(
        name.startswith(("part-", "_temporary")) for name in target.names()
    ):
        raise FileExistsError(f"{path} is not a table, so it is not overwritten.")

    with target.replacement() as staging_path:
        df.write.save(
            staging_path,
            file_format,
            **_CSV_WRITE_OPTIONS if file_format == "csv" else {},
        )
        if check:
            check(read_written_table(df, staging_path, file_format))
    # Invalidate data cached from a previous table at this path to avoid stale reads.
    df.sparkSession.catalog.refreshByPath(path)
    return read_written_table(df, path, file_format)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently with ``write_table``, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                lambda name: write_table(tables[name], f"{folder}/{name}"),
                tables,
            ),
        )
    )


def read_written_table(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read back a table written by ``write_table``. ``df`` only supplies the schema and is not evaluated."""
    options = _CSV_READ_OPTIONS if file_format == "csv" else {}
    return df.sparkSession.read.load(path, file_format, df.schema, **options)
