"""File operations for any file system that Spark supports."""

from __future__ import annotations

import re
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_FILE_COUNT_THRESHOLD = 32
_CREATE_CONFLICT_PATTERN = re.compile(
    "FileAlreadyExistsException|AlreadyBeingCreatedException"
)


class Files:
    """Hadoop FileSystem wrapper for directories and marker files. An instance deletes only paths it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()
        self._java = partial(getattr, spark.sparkContext._jvm)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_complete(self, directory: str) -> bool:
        """Return whether the directory contains the success marker of a completed Spark write."""
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        # Concatenate the paths in the JVM so that a long listing takes one Py4J call instead of three per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def reads_less_than(self, df: DataFrame, threshold_bytes: int) -> bool:
        """Return whether the DataFrame reads only a few files, totaling less than ``threshold_bytes``."""
        # ``DataFrame.inputFiles`` would copy every file name of a large table into Python, one Py4J call at a time.
        uris = df._jdf.inputFiles()
        if not 0 < len(uris) <= _FILE_COUNT_THRESHOLD:
            return False
        resolved_paths = (self._open(self._java("java.net.URI")(uri)) for uri in uris)
        return (
            sum(
                fs.getFileStatus(hadoop_path).getLen()
                for fs, hadoop_path in resolved_paths
            )
            < threshold_bytes
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def listing(self, *paths: str) -> DataFrame:
        """Recursively list the ``file_path``, ``file_size`` and ``file_modification_time`` of each data file."""
        files = self._spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        )
        return files.selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )

    def fingerprint(self, *paths: str) -> int | None:
        """Return a hash of the :meth:`listing` that changes when any file is added, removed or rewritten."""
        return self.listing(*paths).selectExpr("bit_xor(xxhash64(*))").first()[0]

    def uri(self, path: str) -> str:
        """Return the fully qualified, escaped URI of the path, as Spark reports it for input files."""
        fs, hadoop_path = self._open(path)
        return self._path(fs.makeQualified(hadoop_path).toString()).toUri().toString()

    def touch(self, path: str) -> bool:
        """Create an empty file and its parent directories if missing. Return whether this call created the file."""
        fs, hadoop_path = self._open(path)
        try:
            created = fs.createNewFile(hadoop_path)
        except Py4JJavaError as error:
            # Another process created the file between Hadoop's check and its exclusive create.
            if not _CREATE_CONFLICT_PATTERN.search(error.java_exception.toString()):
                raise
            return False
        if created:
            self._created.add(path)
        return created

    def make_folder(self, path: str) -> None:
        """Create a directory, raising ``FileExistsError`` if the path already exists."""
        fs, hadoop_path = self._open(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{path} exists already")
        fs.mkdirs(hadoop_path)
        self._created.add(path)

    def remove_own(self, path: str) -> None:
        """Delete a file or directory created by this instance."""
        if path not in self._created:
            raise PermissionError(f"{path} was not created here and is left alone")
        self._created.remove(path)
        fs, hadoop_path = self._open(path)
        fs.delete(hadoop_path, True)

    def _open(self, path):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
