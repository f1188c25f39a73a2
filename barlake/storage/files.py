"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can read and write.
"""

import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Delimiter for passing a list of paths as a single string. It cannot occur in a path.
_SEPARATOR = "\0\0"

# The partition value that Spark uses in directory names for nulls and empty strings.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WILDCARDS = re.compile(r"[\\*?\[\]{},]")


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by this session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def child(folder: str, *names: str) -> str:
    """Join path components onto a directory path."""
    return "/".join([folder.rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is on remote storage such as S3 or HDFS."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, fetched from the JVM in a single call."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(
        paths
    ).mkString(_SEPARATOR)
    return sorted(
        path.rpartition("/")[2] for path in joined_paths.split(_SEPARATOR) if path
    )


def find_nonstandard_partitions(spark: SparkSession, folder: str, by: str) -> list[str]:
    """Return the partition directories that Spark can read but would have escaped differently.

    For example, PyArrow encodes a space in a key as %20, while Spark leaves it unescaped.
    """
    escape_table = _get_escape_table(spark)
    name_parts = (name.partition("=") for name in child_names(spark, folder))
    keys = [key for column, _, key in name_parts if column == by]
    nonstandard_keys = [
        key for key in keys if unquote(key, "latin-1").translate(escape_table) != key
    ]
    return [child(folder, f"{by}={key}") for key in nonstandard_keys]


def list_partition_names(
    spark: SparkSession, folder: str, by: str, keys: Iterable[str]
) -> list[str]:
    """Return the names of the existing partition directories for the given keys."""
    partition_namer = make_partition_namer(spark)
    requested_names = {partition_namer(by, key) for key in keys}
    return [name for name in child_names(spark, folder) if name in requested_names]


def make_partition_namer(spark: SparkSession) -> Callable[[str, str | None], str]:
    """Return a serializable function that maps a column and key to Spark's partition directory name."""
    escape_table = _get_escape_table(spark)
    return (
        lambda by, key: f"{by.translate(escape_table)}={key.translate(escape_table) if key else _DEFAULT_PARTITION}"
    )


def list_partition_keys(spark: SparkSession, folder: str, by: str) -> set[str]:
    """Return the partition keys written by Spark or PyArrow as strings. Null becomes an empty string."""
    name_parts = (name.partition("=") for name in child_names(spark, folder))
    return {
        "" if key == _DEFAULT_PARTITION else unquote(key)
        for column, _, key in name_parts
        if column == by
    }


def hide_partitions(
    spark: SparkSession, folder: str, by: str, keys: Iterable[str]
) -> str:
    """Move partitions into a new hidden directory, which readers ignore, and return its path.

    Keys without a directory are skipped. The rest are moved with a single Hadoop command.
    """
    names = list_partition_names(spark, folder, by, keys)
    retired_path = child(folder, f"_retired-{uuid.uuid4().hex}")
    if names:
        fs, target = _get_fs_and_path(spark, retired_path)
        joined_paths = _SEPARATOR.join(
            [*(child(folder, name) for name in names), retired_path]
        )
        command = _SEPARATOR.join(
            ["-mv", "--", _WILDCARDS.sub(r"\\\g<0>", joined_paths)]
        )
        arguments = spark._jvm.java.util.regex.Pattern.compile(_SEPARATOR).split(
            command
        )
        shell = spark._jvm.org.apache.hadoop.fs.FsShell(get_hadoop_conf(spark))
        if not fs.mkdirs(target) or shell.run(arguments):
            raise OSError(
                f"could not move all emptied partitions of {folder} to {retired_path}"
            )
    return retired_path


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_escape_table(spark: SparkSession) -> dict[int, str]:
    """Return a `str.translate` table for the characters that Spark escapes in directory names."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    escaped_ascii = catalog_utils.escapePathName("".join(map(chr, range(128))))
    return {int(escape[1:], 16): escape for escape in re.findall("%..", escaped_ascii)}


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


class ManagedFolder:
    """A uniquely named directory owned by this run. Only such directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}_{uuid.uuid4().hex}"
        self._path = child(parent, self.name)

    @property
    def path(self) -> str:
        return self._path

    def remove(self, first: str | None = None) -> None:
        """Delete the directory. This is not atomic, so `first` can name a marker to delete beforehand."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        if first:
            fs.delete(hadoop_path.suffix(f"/{first}"), False)
        fs.delete(hadoop_path, True)


class NestedManagedFolder(ManagedFolder):
    """A managed directory that also deletes its parent if the parent was created for it and is empty."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, label)
        self._own_parent = None if exists(spark, parent) else parent

    def remove(self, first: str | None = None) -> None:
        super().remove(first)
        if self._own_parent and not child_names(self._spark, self._own_parent):
            fs, hadoop_path = _get_fs_and_path(self._spark, self._own_parent)
            fs.delete(hadoop_path, False)
