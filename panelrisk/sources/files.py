"""Directory and small JSON file operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from panelrisk.errors import MissingInputError, WriteRejectedError


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> Any:
        return self._hadoop.Path(self._root, name) if name else self._root

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._system.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._system.isFile(self._root)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting files. If the target folder exists, merge the contents into it."""
        source = self._child(name)
        target = self._child(new_name)
        if self._system.isDirectory(target):
            for entry in list(self.entries(name)):
                self.move(f"{name}/{entry}", f"{new_name}/{entry}")
            return
        self._system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._system.rename(source, target):
            raise WriteRejectedError(
                f"cannot rename {name} to {new_name} in {self.path}"
            )

    def entries(self, name: str = "") -> Iterator[str]:
        """Yield the entry names in the folder or the named subfolder, skipping those Spark treats as hidden."""
        if not self.exists(name):
            return
        listing = self._system.listStatusIterator(self._child(name))
        while listing.hasNext():
            entry = listing.next().getPath().getName()
            if not entry.startswith((".", "_")):
                yield entry

    def read_json(self, name: str) -> Any:
        """Read and parse the JSON file ``name``."""
        if not self.exists(name):
            raise MissingInputError(f"{self.path}/{name} does not exist")
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, document: Any) -> None:
        """Write a new JSON file atomically. Raise if the file already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(document).encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._child(name)):
            raise WriteRejectedError(f"{self.path}/{name} already exists")
