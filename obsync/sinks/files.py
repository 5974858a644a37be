"""Basic file operations for the writers, on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Reader and writer options that disable Hadoop's hidden checksum sidecar files on mounted file systems.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Parquet has page-level checksums, so sidecar files would only double the file count.
PARQUET_OPTIONS = {**NO_CHECKSUM_FILES, "parquet.page.verify-checksum.enabled": "true"}


class Files:
    """A wrapper around the Hadoop FileSystem API. All paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified root URI, for code that is unaware of Spark's default file system."""
        return self._system.makeQualified(self._path("")).toString()

    def mounted_path(self) -> str | None:
        """Return the root as a local path, or None if it is only accessible through Hadoop."""
        root_uri = self._system.makeQualified(self._path("")).toUri()
        return root_uri.getPath() if root_uri.getScheme() == "file" else None

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_folder(self, name: str = "") -> bool:
        return self._system.isDirectory(self._path(name))

    def names(self, folder: str = "") -> list[str]:
        """List a directory's non-hidden entries in sorted order. Return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, folder: str, name: str, content: str | bytes = "") -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{folder}/_{uuid4().hex}")
        target_path = self._path(f"{folder}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.root}/{folder}/{name} was written by another run in the meantime"
            )

    def _path(self, name: str):
        return self._path_class(f"{self.root}/{name}")
