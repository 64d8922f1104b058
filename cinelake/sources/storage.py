"""Helpers for small files and temporary storage on the cluster's shared file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves to the same location on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def require_distinct_dirs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Raise ``ValueError`` if the directories are the same, so a job cannot overwrite its input tables."""
    if qualified_uri(spark, input_dir) == qualified_uri(spark, output_dir):
        raise ValueError(
            f"{output_dir} is the job's input; the output needs a folder of its own"
        )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small folder, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def iterate_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, modification time in microseconds and size from a paginated folder listing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.isFile():
            yield status.getPath().getName(), status.getModificationTime() * 1000, status.getLen()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small value, such as a manifest, to a single UTF-8 JSON file."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{path}.{uuid.uuid4().hex}.part"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value, ensure_ascii=False).encode("utf-8"))
    finally:
        stream.close()
    rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(file_system.getUri(), file_system.getConf()).rename(
        temp_path, _resolve_hadoop_path(spark, path)[1], options
    )


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _create_unique_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local mode falls back to a local temporary folder, which is deleted when the application exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir
            or _create_unique_folder(
                spark, Path(tempfile.gettempdir()).as_uri(), "cinelake"
            )
        )
    return configured_dir or sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder in shared storage. It is deleted when the application exits."""
    return _create_unique_folder(spark, shared_folder(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so executor loss cannot change the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Materialise ``rows`` like :func:`checkpoint`, but as Parquet to allow column pruning on wide tables."""
    path = f"{create_temp_dir(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
