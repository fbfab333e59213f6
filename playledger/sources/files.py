"""File listing and small JSON file I/O on any file system available to the Spark session."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> Any:
    """Convert `path` to a Hadoop `Path`. PySpark has no file system API of its own."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str) -> Any:
    """Return the Hadoop `FileSystem` for `path`, using the session's credentials."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path(spark, path).getFileSystem(hadoop_conf)


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._files = file_system(spark, path)

    def holds(self, name: str = "") -> bool:
        """Return whether the entry `name` exists. Without a name, check the directory itself."""
        return self._files.exists(self._child(name))

    def subfolders(self, candidates: Sequence[str]) -> list[str]:
        """Return the `candidates` that exist, without a directory listing. Depths must be equal."""
        return sorted("/".join(path) for path in self._within(candidates, ""))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(path[-1] for path in self._paths(pattern))

    def names_in(self, subfolders: Sequence[str], pattern: str) -> dict[str, list[str]]:
        """Map each subdirectory to the sorted names matching a glob. Depths must be equal."""
        names_by_dir: dict[str, list[str]] = {subfolder: [] for subfolder in subfolders}
        for *parents, name in sorted(self._within(subfolders, pattern)):
            names_by_dir["/".join(parents)].append(name)
        return names_by_dir

    def any_name(self, pattern: str) -> str | None:
        """Return the name of one entry that matches a glob pattern, or None if none does."""
        matches = self._matches(pattern)
        return matches[0].getPath().getName() if matches else None

    def read_json(self, name: str) -> Any:
        """Parse the JSON file `name`, or return None if it does not exist."""
        if not self.holds(name):
            return None
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, record: Any) -> None:
        """Atomically create a JSON file, failing if it already exists."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._files.rename(self._draft(record), self._child(name)):
            raise OSError(f"could not store {self.path}/{name}")

    def put_json(self, name: str, record: Any) -> None:
        """Atomically create or overwrite a JSON file. Readers see the old or the new version."""
        temp_path = self._draft(record)
        sc = self._spark.sparkContext
        rename_enum = getattr(sc._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = sc._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(sc._jvm, "org.apache.hadoop.fs.FileContext")
        context = file_context_cls.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(
            *map(self._files.makeQualified, (temp_path, self._child(name))), options
        )

    def _draft(self, record: Any) -> Any:
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=2, default=str).encode())
        finally:
            stream.close()
        return temp_path

    def _within(self, subfolders: Sequence[str], pattern: str) -> list[list[str]]:
        patterns = [f"{subfolder}/{pattern}" for subfolder in subfolders]
        if not patterns:
            return []
        depth = len(PurePosixPath(patterns[0]).parts)
        return [path[-depth:] for path in self._paths("{" + ",".join(patterns) + "}")]

    def _paths(self, pattern: str) -> list[list[str]]:
        """Return each match's path components, fetched as one string to minimize JVM calls."""
        if not (matches := self._matches(pattern)):
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        path_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return [path.split("/") for path in path_seq.mkString("\0").split("\0")]

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._files.globStatus(self._child(pattern)) or []

    def _child(self, name: str) -> Any:
        return hadoop_path(self._spark, f"{self.path}/{name}")
