"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may have a trailing slash."""
    return "/".join([folder.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, with its file system scheme and no trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def raise_if_exists(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any of the paths exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def list_dir(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in `folder` that start with `prefix`, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if name.startswith(prefix)]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the values of the `column=N` partition directories in ascending order."""
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix)) for name in list_dir(spark, folder, prefix)
    )


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in `parent` that is deleted on application exit."""
    path = join_path(parent, f"roadwatch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Atomically rename a staged file or directory to `target`, which must not already exist."""
    raise_if_exists(spark, target)
    fs, hadoop_path = _get_fs_and_path(spark, draft)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {draft} to {target}")


def remove_owned_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that the caller created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def draft_of(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield an unused staging path to write to before publishing as `target`.

    The path is in a new hidden directory next to the target, which readers skip. Only that
    directory is deleted on exit.
    """
    staging_dir = join_path(
        qualify_path(spark, target).rpartition("/")[0], f"_draft-{uuid.uuid4().hex}"
    )
    make_dir(spark, staging_dir)
    try:
        yield join_path(staging_dir, "data")
    finally:
        remove_owned_dir(spark, staging_dir)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to a staging path, then rename it to `path`."""
    with draft_of(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        publish(spark, staging_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
