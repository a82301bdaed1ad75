"""File operations that the DataFrame API does not provide, for any Hadoop file system."""

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# For ``maxFileAge``: by default a stream skips files a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Disable Hadoop's ``.crc`` files on mounted file systems, since they break file names that contain colons.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Maximum input size of a micro-batch, unless a single file is larger.
MAX_BATCH_BYTES = 2**37

_LISTING_THREADS = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_mounted = fs.getUri().getScheme() == "file"
        # Bypass the checksum wrapper on mounted file systems: it hides files and its renames are not atomic.
        self._system = fs.getRawFileSystem() if self._is_mounted else fs

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString().rstrip("/")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def last_match(self, pattern: str) -> str | None:
        """Return the last path that ``glob`` would list, if any, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def list_files(self, folder: str) -> dict[str, int]:
        """Recursively list file sizes under ``folder``, keyed by relative path. Hidden files are included."""

        def list_entries(prefix: str) -> list[tuple[str, int | None]]:
            statuses = self._system.listStatus(self._path(f"{folder}/{prefix}"))
            return [
                (prefix + s.getPath().getName(), s.getLen() if s.isFile() else None)
                for s in statuses
            ]

        sizes, pending_dirs = {}, [""]
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            while pending_dirs:
                entries = [
                    entry
                    for listing in pool.map(list_entries, pending_dirs)
                    for entry in listing
                ]
                sizes.update((path, size) for path, size in entries if size is not None)
                pending_dirs = [f"{path}/" for path, size in entries if size is None]
        return sizes

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not rename {source} to {target}")
