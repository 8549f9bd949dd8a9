"""Read and write a shared folder of small text files as a DataFrame of ``file_name`` and ``content``.

Executors access the files through Arrow. Spark's built-in file sources are unsuitable: they generate their own
output file names, and they skip empty files and names that start with a dot, as some tickers do.
"""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import repartition_by_keys
from tidemark.sources.folders import Folder
from tidemark.sources.workspace import materialize

# File names cannot contain the slash in a ticker such as "ABC/B", so it is replaced with this character on disk.
_SLASH = "\N{FULLWIDTH SOLIDUS}"


def read_text_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Return one row per file in ``folder`` whose name ends in ``suffix``. A missing folder is treated as empty."""
    uri = Folder(spark, folder).arrow_uri

    def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        file_infos = filesystem.get_file_info(
            fs.FileSelector(root, allow_not_found=True)
        )
        file_names = pa.array(
            (info.base_name.replace(_SLASH, "/") for info in file_infos), pa.string()
        )
        yield from pa.table({"file_name": file_names}).to_batches(10_000)

    # Listing a folder cannot be parallelized, so a single task lists it and the reads are then distributed.
    file_names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_file_names, "file_name string"
    )
    return read_files_by_name(
        file_names_df.filter(file_names_df["file_name"].endswith(suffix)), folder
    )


def read_files_by_name(df: DataFrame, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``content`` of each file listed in ``df``, skipping any missing from ``folder``."""
    uri = Folder(df.sparkSession, folder).arrow_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                if (path := _path(root, name)) and filesystem.get_file_info(
                    path
                ).is_file:
                    with filesystem.open_input_stream(path, compression=None) as stream:
                        content = stream.read().decode(errors="replace")
                    yield pa.record_batch({"file_name": [name], "content": [content]})

    return repartition_by_keys(df.select("file_name"), "file_name").mapInArrow(
        read_partition, "file_name string, content string"
    )


def write_text_files(df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``folder/file_name`` and return the ``file_name`` of each file written.

    Other files in the folder are left untouched. Each file is written to a temporary path and then renamed, so a
    failed or retried task cannot leave a partial file under the final name.
    """
    uri = Folder(df.sparkSession, folder).arrow_uri
    driver_filesystem, output_dir = fs.FileSystem.from_uri(uri)
    driver_filesystem.create_dir(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if not (path := _path(root, name)):
                    raise ValueError(f"{name!r} cannot be the name of a file in {uri}.")
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, path)
            yield batch.select(["file_name"])

    return materialize(
        df.select("file_name", "content").mapInArrow(
            write_partition, "file_name string"
        ),
        "file_names",
    )


def _path(root: str, name: str) -> str | None:
    """Resolve an untrusted file name to a path directly under ``root``, or return None if the name is invalid."""
    name = name.replace("/", _SLASH)
    return (
        None
        if re.search(r"\0|\A\.*\Z", name) or len(name.encode()) > 255
        else f"{root}/{name}"
    )
