"""I/O for the landing folder, which holds one small JSON file per movie document.

Spark's file sinks do not support custom file names, and its file sources skip empty files, which a
load must report as corrupt. Tasks therefore read and write these files directly through Arrow's file
systems (local, HDFS, S3, GCS, Azure), using concurrent I/O to hide object store latency.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from cinelake.operators.joins import broadcast_if_small
from cinelake.sources import storage
from cinelake.sources.tables import create_temp_table_folder, create_local_dataframe

FILE_PREFIX = "movie_"
FILE_SUFFIX = ".json"
FILES_PER_TASK = 20_000
FILES_IN_MEMORY = 500
OPEN_FILES_PER_TASK = 16

_LISTING_SCHEMA = "file_name string, modified_at timestamp_ntz, n_bytes bigint"


def movie_file_name(movie_id: Column) -> Column:
    """Build the landing file name for a movie ID."""
    return concat(lit(FILE_PREFIX), movie_id.cast("string"), lit(FILE_SUFFIX))


def landed_movie_id(file_name: Column) -> Column:
    """Extract the movie ID from a canonical landing file name; return null for any other name."""
    pattern = f"^{re.escape(FILE_PREFIX)}(0|-?[1-9][0-9]*){re.escape(FILE_SUFFIX)}\\z"
    return regexp_extract(file_name, pattern, 1).try_cast("bigint")


def is_movie_file(file_name: Column) -> Column:
    """Whether a name matches ``movie_*.json``; manifests and temporary files do not."""
    return file_name.startswith(FILE_PREFIX) & file_name.endswith(FILE_SUFFIX)


def _connection(spark: SparkSession, folder: str) -> tuple[str, int]:
    """Return the folder's Arrow-compatible URI and the maximum number of open files per task."""
    uri = re.sub("^s3[an]:", "s3:", storage.qualified_uri(spark, folder))
    return uri, 1 if uri.startswith("file:") else OPEN_FILES_PER_TASK


def _iter_listing_batches(
    files: Iterator[tuple[str, int, int]],
) -> Iterator[pa.RecordBatch]:
    while page := list(islice(files, FILES_PER_TASK)):
        names, mtimes_us, sizes = zip(*page)
        timestamps = pa.array(mtimes_us, pa.timestamp("us"))
        yield pa.record_batch(
            {"file_name": names, "modified_at": timestamps, "n_bytes": sizes}
        )


def list_movie_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name``, ``modified_at`` and ``n_bytes`` of the ``movie_*.json`` files in a folder, if it exists.

    No file system can split the listing of one folder, but only one page of it is in memory at a time. A task pages
    through a mounted folder. Arrow cannot page through a remote store, so there Hadoop's client does.
    """
    uri, _ = _connection(spark, folder)

    def scan_mounted_folder(_batches):
        with os.scandir(FileSystem.from_uri(uri)[1]) as entries:
            files = filter(
                os.DirEntry.is_file,
                (entry for entry in entries if entry.name.startswith(FILE_PREFIX)),
            )
            yield from _iter_listing_batches(
                (file.name, file.stat().st_mtime_ns // 1000, file.stat().st_size)
                for file in files
            )

    listing = create_local_dataframe(spark, [], _LISTING_SCHEMA)
    if not storage.exists(spark, folder):
        return listing
    if uri.startswith("file:"):
        listing = spark.range(1, numPartitions=1).mapInArrow(
            scan_mounted_folder, _LISTING_SCHEMA
        )
    else:
        staging = create_temp_table_folder(spark, "listing")
        staging.write("files", listing)
        for page in _iter_listing_batches(storage.iterate_files(spark, folder)):
            staging.append(
                "files", spark.createDataFrame(pa.table(page), listing.schema)
            )
        listing = staging.read("files", listing.schema)
    return listing.filter(is_movie_file(col("file_name")))


def read_movie_files(
    spark: SparkSession, folder: str, archive: DataFrame | None = None
) -> DataFrame:
    """One row per ``movie_*.json`` file, empty ones too: ``file_name, modified_at, file_text``.

    The rows of an ``archive`` of earlier files are included, unless the folder has a file of the same name.

    Raises:
        FileNotFoundError: If no file matches and there is no archive.
    """
    listing = storage.checkpoint(list_movie_files(spark, folder))
    n_files = listing.count()
    if n_files == 0 and archive is None:
        raise FileNotFoundError(f"{folder} holds no {FILE_PREFIX}*{FILE_SUFFIX} file")
    landed_files = with_file_text(listing, folder, n_files).drop("n_bytes")
    if archive is None:
        return landed_files
    return landed_files.unionByName(
        archive.join(
            broadcast_if_small(listing.select("file_name")), "file_name", "left_anti"
        )
    )


def with_file_text(listing: DataFrame, folder: str, n_files: int) -> DataFrame:
    """Read each row's ``file_name`` in parallel into a ``file_text`` column; ``n_files`` is the listing's row count."""
    uri, max_open_files = _connection(listing.sparkSession, folder)
    n_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_files / FILES_PER_TASK),
    )

    def read_contents(batches):
        file_system, root = FileSystem.from_uri(uri)

        def read_file(name):
            with file_system.open_input_file(f"{root}/{name}") as stream:
                return stream.read()

        with ThreadPoolExecutor(max_open_files) as pool:
            for batch in batches:
                for start in range(0, len(batch), FILES_IN_MEMORY):
                    chunk = batch.slice(start, FILES_IN_MEMORY)
                    contents = list(pool.map(read_file, chunk["file_name"].to_pylist()))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    schema = StructType([*listing.schema, StructField("content", BinaryType())])
    files = listing.repartition(n_partitions, "file_name").mapInArrow(
        read_contents, schema
    )
    return files.select(
        *listing.columns, col("content").cast("string").alias("file_text")
    )


def flag_existing(rows: DataFrame, folder: str, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``file_name`` exists in the folder.

    Each name is looked up directly, so the cost does not grow with the size of the folder.
    """
    uri, _ = _connection(rows.sparkSession, folder)

    def check_files_exist(batches):
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            file_infos = file_system.get_file_info(
                [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
            )
            yield batch.append_column(
                flag_column, pa.array([info.is_file for info in file_infos], pa.bool_())
            )

    return rows.mapInArrow(
        check_files_exist,
        StructType([*rows.schema, StructField(flag_column, BooleanType())]),
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` to a UTF-8 file named ``file_name``.

    Each file is written to a hidden temporary path and then renamed, so a failed task leaves no
    partial document and task retries are idempotent.
    """
    uri, max_open_files = _connection(files.sparkSession, folder)
    storage.make_folder(files.sparkSession, folder)

    def write_contents(batches):
        file_system, root = FileSystem.from_uri(uri)

        def write_file(name, content):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is not a plain file name")
            temp_path = f"{root}/.{uuid.uuid4().hex}.part"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content)
            file_system.move(temp_path, f"{root}/{name}")

        with ThreadPoolExecutor(max_open_files) as pool:
            for batch in batches:
                list(
                    pool.map(
                        write_file,
                        batch["file_name"].to_pylist(),
                        batch["content"].to_pylist(),
                    )
                )
                yield batch.select(["file_name"])

    contents = files.select(
        "file_name", col("file_text").cast("binary").alias("content")
    )
    contents.mapInArrow(write_contents, "file_name string").write.format("noop").mode(
        "append"
    ).save()
