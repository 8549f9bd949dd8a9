"""Read, parse and write bars in the per-symbol CSV cache."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    when,
)

from tidemark.columns import BAR_KEY, BAR_VALUES
from tidemark.functions.scalars import ISO_DATE
from tidemark.operators.versions import get_latest_versions
from tidemark.session import repartition_by_keys
from tidemark.sources.text_files import read_text_files, write_text_files

# Cache file format: the file name suffix after the symbol, the CSV header and the line schema.
FILE_SUFFIX = "_raw.csv"
HEADER = "Date,Open,High,Low,Close,Volume"
LINE_SCHEMA = {
    "ts": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}

_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_VALID_LINE_PATTERN = rf"\A{ISO_DATE}(?:,(?:{_DECIMAL})?){{4}},(?:[+-]?\d+)?\z"


def file_name() -> Column:
    """Build the cache file name from the ``symbol`` column."""
    return concat("symbol", lit(FILE_SUFFIX)).alias("file_name")


def filter_cache_files(files: DataFrame) -> DataFrame:
    """Keep only files ending in ``FILE_SUFFIX`` and extract ``symbol`` from each file name."""
    name = col("file_name")
    symbol = left(name, length(name) - len(FILE_SUFFIX))
    return files.filter(name.endswith(FILE_SUFFIX)).withColumn("symbol", symbol)


def parse_cache_files(files: DataFrame) -> DataFrame:
    """Parse cache files with ``parse_lines``, repartitioning by symbol first to avoid shuffling the exploded lines."""
    return parse_lines(repartition_by_keys(filter_cache_files(files), "symbol"))


def parse_lines(cache_files: DataFrame) -> DataFrame:
    """Parse ``filter_cache_files`` output into one typed row per data line, storing malformed lines in ``bad_line``."""
    lines = cache_files.select(
        "file_name",
        "symbol",
        posexplode(split("content", r"\r?\n")).alias("index", "line"),
    )
    lines = lines.filter(~col("line").isin("", HEADER)).withColumn(
        "fields", split("line", ",")
    )
    parsed = lines.withColumns(
        {
            name: get("fields", index).try_cast(data_type)
            for index, (name, data_type) in enumerate(LINE_SCHEMA.items())
        }
    )
    line = col("line")
    is_volume_valid = col("volume").isNotNull() | line.endswith(",")
    is_valid = line.rlike(_VALID_LINE_PATTERN) & col("ts").isNotNull() & is_volume_valid
    return parsed.select(
        "file_name",
        (col("index") + 1).alias("line_no"),
        when(~is_valid, line).alias("bad_line"),
        "symbol",
        *LINE_SCHEMA,
    )


def get_valid_bars(lines: DataFrame) -> DataFrame:
    """Return raw bars from valid lines, keeping the last line per symbol and date."""
    valid_lines = lines.filter(col("bad_line").isNull()).select(
        *BAR_KEY, *BAR_VALUES, "line_no"
    )
    return get_latest_versions(valid_lines, "line_no").drop("line_no")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their file names and line numbers."""
    return lines.filter(col("bad_line").isNotNull()).select(
        "file_name", "line_no", "bad_line"
    )


def read_bar_files(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read valid, deduplicated bars from a cache directory."""
    return get_valid_bars(
        parse_cache_files(read_text_files(spark, cache_dir, FILE_SUFFIX))
    )


def write_bar_files(bars: DataFrame, cache_dir: str) -> DataFrame:
    """Write daily ``bars`` to one file per symbol, in date order and at full precision, and return the file names."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in LINE_SCHEMA]
    # Lines start with an ISO date, so a lexicographic sort is chronological. One line per day bounds the file size.
    body = array_join(sort_array(collect_list(concat_ws(",", *fields))), "\n")
    files = bars.groupBy("symbol").agg(
        concat(lit(f"{HEADER}\n"), body, lit("\n")).alias("content")
    )
    return write_text_files(files.select(file_name(), "content"), cache_dir)
