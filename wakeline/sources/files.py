"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI so that equivalent paths compare equal."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString().removesuffix("/")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing directory."""
    fs, path = _resolve(spark, location)
    return fs.isDirectory(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if `directory` does not exist."""
    fs, path = _resolve(spark, directory)
    entries = fs.listStatus(path) if fs.exists(path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"The file {location} does not exist")
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Never overwrites an existing file."""
    temp_location = f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, temp_location, location)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. Never overwrites `destination`."""
    fs, destination_path = _resolve(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(
        _resolve(spark, source)[1], destination_path
    ):
        raise FileExistsError(f"{destination} is already taken")


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location
