"""File system utilities for operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so paths resolve the same way as in ``spark.read``.
"""

from collections.abc import Collection

from pyspark.sql import SparkSession

# Files and folders that a Spark job leaves in its output folder, whether or not it succeeds.
_OUTPUT_PATTERNS = ("part-*", "_SUCCESS", "_temporary", ".spark-staging-*", ".*.crc")

_temporary_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, names: Collection[str]):
    fs, pattern = _get_fs_and_path(spark, f"{folder}/{{{','.join(names)}}}")
    return fs.globStatus(pattern) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_paths(
    spark: SparkSession, folder: str, names: Collection[str]
) -> list[str]:
    """List the paths in ``folder`` that match any of the glob patterns in ``names``."""
    return (
        [status.getPath().toString() for status in _glob(spark, folder, names)]
        if names
        else []
    )


def check_replaceable(spark: SparkSession, path: str, *other_names: str) -> None:
    """Raise if overwriting ``path`` would destroy anything other than Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    all_entries = _glob(spark, path, ["*"])
    output_entries = _glob(spark, path, [*_OUTPUT_PATTERNS, *other_names])
    if fs.isFile(hadoop_path) or len(all_entries) > len(output_entries):
        raise FileExistsError(f"{path} holds something other than an earlier result")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(hadoop_path.toString())


def remove_temporary_subfolder(spark: SparkSession, path: str) -> None:
    """Delete a direct subfolder of one of this process's temporary folders; reject other paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if hadoop_path.getParent().toString() not in _temporary_folders:
        raise PermissionError(f"{path} was not made by this application")
    fs.delete(hadoop_path, True)
