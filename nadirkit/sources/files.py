"""Basic file operations on the file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Only deletes entries whose names it generated."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._class("Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def _class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified, percent-encoded URI."""
        return (
            self._fs.makeQualified(self._path_class(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` in it, exists."""
        return self._fs.exists(self._at(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def names(self, subdir: str = "") -> list[str]:
        """List the entry names visible to Spark readers; empty if the directory is missing."""
        if not self.exists(subdir):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subdir))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, keep_existing: bool = False) -> None:
        """Write a small text file atomically."""
        temp_name = self.new_name("_draft-")
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self.reveal(temp_name, name) and not (
            keep_existing and self.exists(name)
        ):
            options = self._gateway.new_array(self._class("Options$Rename"), 1)
            options[0] = self._class("Options$Rename").OVERWRITE
            context = self._class("FileContext").getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._at(temp_name), self._at(name), options)
        self.discard_own()

    def new_name(self, prefix: str = "") -> str:
        """Generate a unique entry name. Spark readers ignore names with a leading underscore."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def discard_own(self) -> None:
        """Delete the entries whose names this instance generated with ``new_name``."""
        while self._own:
            self._fs.delete(self._at(self._own.pop()), True)

    def reveal(self, temp_name: str, name: str) -> bool:
        """Commit a temporary entry by renaming it to ``name``. Return False if ``name`` exists."""
        return not self.exists(name) and self._fs.rename(
            self._at(temp_name), self._at(name)
        )
