"""Jobs that read, write and audit the shared cache of per-symbol CSV files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, min_by

from tidemark.columns import BAR_KEY
from tidemark.functions.series import BY_SYMBOL
from tidemark.operators.cleaning import filter_bars
from tidemark.plans import inputs
from tidemark.session import create_small_dataframe
from tidemark.settings import DEFAULT_END, DEFAULT_START
from tidemark.sources import bar_files, text_files
from tidemark.sources.tables import read_table, write_table
from tidemark.sources.workspace import (
    dropping_intermediates,
    materialize,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

# A cached close counts as repriced if it differs from the provider's by more than this relative tolerance.
_PRICE_TOLERANCE = 1e-6


def read_cache_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Parse the cache files into one typed table of bars, and write invalid lines to ``quarantine``.

    Files are read from ``cache_dir`` if given, and from the ``cache_files`` table otherwise.
    """
    if cache_dir:
        files = text_files.read_text_files(spark, cache_dir, bar_files.FILE_SUFFIX)
    else:
        files = read_table(spark, data_dir, "cache_files")
    lines = bar_files.parse_cache_files(files)
    write_table(
        bar_files.get_invalid_lines(lines),
        f"{resolve_output_folder(spark, out_dir, 'cache')}/quarantine",
    )
    return bar_files.get_valid_bars(lines)


def export_bar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean bars to ``out_dir`` as one cache file per symbol, then read back and summarise each file."""
    folder = resolve_output_folder(spark, out_dir, "bar_files")
    written_files = bar_files.write_bar_files(
        inputs.daily_bars(spark, data_dir), folder
    )
    lines = bar_files.parse_lines(
        bar_files.filter_cache_files(
            text_files.read_files_by_name(written_files, folder)
        )
    )
    return lines.groupBy("file_name", "symbol").agg(
        count("*").alias("n_rows"),
        min_by("ts", "line_no").alias("first_ts"),
        max_by("ts", "line_no").alias("last_ts"),
        max_by("close", "line_no").alias("last_close"),
        F.sum("volume").alias("total_volume"),
    )


def load_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
    symbols: Sequence[str] | None = None,
    force: bool | None = None,
) -> DataFrame:
    """Load bars from the cache, or from the provider on a cache miss or forced refresh; see ``load_tickers``.

    Tickers come from ``symbols`` if given, else from ``run_configs`` along with their ``force_download`` flags.
    If given, ``force`` overrides the flag for every ticker.
    Without a ``cache_dir``, the cache is the ``cache_files`` table, overridden by the files in ``<out_dir>/cache``.
    """
    folder = resolve_output_folder(spark, out_dir, "loaded")
    if symbols is None:
        tickers = get_requested_tickers(read_table(spark, data_dir, "run_configs"))
    else:
        tickers = create_small_dataframe(
            spark,
            [(symbol, False) for symbol in set(symbols)],
            "symbol string, forced boolean",
        )
    if force is not None:
        tickers = tickers.withColumn("forced", lit(force))
    archive = None if cache_dir else read_table(spark, data_dir, "cache_files")
    provider_bars = filter_bars(inputs.daily_bars(spark, data_dir), start, end)
    return load_tickers(
        tickers, provider_bars, cache_dir or f"{folder}/cache", folder, archive
    )


@dropping_intermediates()
def load_tickers(
    tickers: DataFrame,
    provider: DataFrame,
    cache_dir: str,
    out_dir: str,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Write ``bars`` for ``tickers(symbol, forced)``, tagged by ``source``; list tickers without bars in ``no_data``.

    Each ticker's file is looked up in ``cache_dir`` first, then in the ``archive`` table. Cache files are written only
    for tickers fetched from ``provider``; all other cache files are left unchanged.
    """
    requested_files = tickers.filter("NOT forced").select(bar_files.file_name())
    cache_hits = materialize(
        text_files.read_files_by_name(requested_files, cache_dir), "cache_hits"
    )
    if archive is not None:
        missing_files = requested_files.join(cache_hits, "file_name", "left_anti")
        cache_hits = cache_hits.unionByName(
            archive.select(*cache_hits.columns).join(
                missing_files, "file_name", "left_semi"
            )
        )
    cache_misses = tickers.join(
        bar_files.filter_cache_files(cache_hits), "symbol", "left_anti"
    )

    cached_bars = bar_files.get_valid_bars(
        bar_files.parse_cache_files(cache_hits)
    ).withColumn("source", lit("cache"))
    fetched_bars = provider.join(cache_misses, "symbol", "left_semi").withColumn(
        "source", lit("provider")
    )
    bars = write_table(cached_bars.unionByName(fetched_bars), f"{out_dir}/bars")

    bar_files.write_bar_files(bars.filter(col("source") == "provider"), cache_dir)
    no_data_tickers = tickers.select("symbol").join(
        bars.select("symbol").distinct(), "symbol", "left_anti"
    )
    if n_no_data := write_table(no_data_tickers, f"{out_dir}/no_data").count():
        log.warning("%d tickers gave no data; see %s/no_data.", n_no_data, out_dir)
    return bars


def stale_cache_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cache file needs a forced refresh because the provider has newer bars or revised prices."""
    files = read_table(spark, data_dir, "cache_files")
    symbols = bar_files.filter_cache_files(files).select("symbol")
    cached_bars = bar_files.get_valid_bars(bar_files.parse_cache_files(files))
    cached_bars = cached_bars.select(
        *BAR_KEY, col("ts").alias("cached_ts"), col("close").alias("cached_close")
    )
    provider_bars = (
        inputs.daily_bars(spark, data_dir)
        .join(symbols, "symbol", "left_semi")
        .select(*BAR_KEY, "close")
    )

    joined_df = cached_bars.join(provider_bars, list(BAR_KEY), "full")
    joined_df = joined_df.withColumn(
        "last_cached_ts", F.max("cached_ts").over(BY_SYMBOL.whole)
    )
    last_cached_ts = col("last_cached_ts")
    price_diff = F.abs(col("cached_close") - col("close"))
    counts = joined_df.groupBy("symbol").agg(
        count("cached_ts").alias("n_cached"),
        F.max("cached_ts").alias("last_cached_ts"),
        count_if(last_cached_ts.isNull() | (col("ts") > last_cached_ts)).alias(
            "n_newer"
        ),
        count(price_diff).alias("n_compared"),
        count_if(price_diff > F.abs("close") * _PRICE_TOLERANCE).alias("n_repriced"),
    )
    report = symbols.join(counts, "symbol", "left").fillna(0)
    return report.withColumn("stale", col("n_newer") + col("n_repriced") > 0)


def get_requested_tickers(configs: DataFrame) -> DataFrame:
    """Return each distinct ticker as ``symbol``, with ``forced`` true if any of its runs sets ``force_download``."""
    by_ticker = configs.dropna(subset="ticker").groupBy(col("ticker").alias("symbol"))
    return by_ticker.agg((count_if("force_download") > 0).alias("forced"))
