"""Directory operations on any file system Spark can read: local disk, HDFS or an object store."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path and the Spark session whose Hadoop configuration is used to resolve it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def qualified(self) -> str:
        """Return the fully qualified path, as reported by Spark's readers."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the path as a URI with its scheme, so it resolves to the same location outside Spark."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, skipping those starting with `_` or `.` as Spark does."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not already exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self, name: str) -> dict:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON entries, where the latest is the current state. Assumes a single writer."""

    folder: Folder

    def latest(self) -> dict | None:
        """Return the latest entry, or None. Numbers are contiguous, so binary search avoids listing the growing log."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )
        return self.folder.read_json(self._name(number)) if number else None

    def add(self, entry: dict, after: dict | None) -> None:
        """Append `entry` as the successor of `after`. Fails if a concurrent writer has already used that number."""
        number = after["number"] + 1 if after else 1
        self.folder.create_json(self._name(number), {**entry, "number": number})

    def _lacks(self, number: int) -> bool:
        return not (self.folder / self._name(number)).exists()

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
