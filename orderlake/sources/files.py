"""File listing and state file helpers. They use Hadoop's FileSystem API to support any Spark path."""

import json
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches `path`, which may be a glob pattern."""
    fs, pattern = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(pattern))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_names(spark: SparkSession, path: str) -> list[str]:
    """Return the base name of each file or directory matching the glob pattern `path`."""
    fs, pattern = _get_fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.globStatus(pattern) or []]


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the partition values of the `column=value` directories directly under `path`."""
    partition_dirs = list_matching_names(spark, f"{path.rstrip('/')}/{column}=*")
    return [name.removeprefix(f"{column}=") for name in partition_dirs]


def write_state_file(spark: SparkSession, path: str, state: dict) -> None:
    """Write job state to a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(state).encode())
    finally:
        stream.close()


def read_state_file(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON state file, returning None if it is missing or only partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def set_modification_time(
    spark: SparkSession, directory: str, unix_millis: int
) -> None:
    """Set the modification time of the files in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    for status in fs.listStatus(hadoop_path):
        fs.setTimes(status.getPath(), unix_millis, -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class TemporaryFolder:
    """A uniquely named temporary directory under `parent`.

    It is deleted when the application ends or, if used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/orderlake-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self._file_system.delete(self._location, True)
