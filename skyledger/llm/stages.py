"""Durable checkpoint tables between the stages of a long job, so that a restart skips completed stages."""

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import FileSystem, escape_glob

_COMPLETION_MARKER = "_FINISHED"


class StageTables:
    """Stage outputs stored under ``checkpoint_dir`` and keyed by the current files in ``inputs``.

    Inputs are fingerprinted by file path and size, so a corpus that has grown is reprocessed from scratch.
    Code or config changes aren't detected and require a new directory. Old outputs are never deleted.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, inputs: Sequence[str]):
        sources = [(FileSystem(spark, path), path) for path in inputs]
        file_sizes = {fs.qualified(path): fs.list_files(path) for fs, path in sources}
        digest = hashlib.sha256(
            json.dumps(file_sizes, sort_keys=True).encode()
        ).hexdigest()[:16]
        self._spark = spark
        self._files = FileSystem(spark, checkpoint_dir)
        self._root = f"{self._files.qualified(checkpoint_dir)}/{digest}"

    def read_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's completed table, first calling ``build`` and writing its result if there is none.

        Each attempt writes to its own directory, which is ignored until it has a completion marker.
        """
        marker_path = self._files.last_match(
            f"{escape_glob(f'{self._root}/{name}')}/*/{_COMPLETION_MARKER}"
        )
        if marker_path:
            attempt_dir = marker_path.removesuffix(f"/{_COMPLETION_MARKER}")
        else:
            attempt_dir = f"{self._root}/{name}/{uuid.uuid4().hex}"
            build().write.parquet(attempt_dir)
            self._files.write_text(f"{attempt_dir}/{_COMPLETION_MARKER}", "")
        return self._spark.read.parquet(escape_glob(attempt_dir))
