"""Incremental ingestion from a drop folder, reading each file once."""

import logging
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.locations import Location
from patronkit.runtime import create_small_df

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
MAX_IGNORED_FILES_PER_BATCH = 100

# Spark's file discovery treats files with these prefixes as metadata and skips them.
_HIDDEN_PREFIXES = (".", "_")
# By default Spark ignores files a week older than the newest one, which can exclude moved files.
_UNLIMITED_FILE_AGE = "365000d"
_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"


@dataclass(frozen=True)
class DropFolder:
    """A source for the files directly under ``path`` whose names match the glob ``pattern``.

    Each batch is a DataFrame of ``file_path`` (the file name) and ``file_bytes``. Hadoop cannot
    open files with a colon in their name, so these are skipped with a warning.
    """

    spark: SparkSession
    path: str
    pattern: str
    files_per_batch: int = FILES_PER_BATCH

    def take_new(
        self, checkpoint: str, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Stream the files not yet recorded in ``checkpoint``, reading them on the executors.

        ``process_batch`` receives each micro-batch and its ID. If a job is interrupted, its last
        batch is replayed with the same ID and files.
        """
        folder = re.sub(
            _SCHEME_AND_HOST, "", Location(self.spark, self.path).qualified()
        )
        file_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
        is_top_level = F.regexp_count(file_path, F.lit("/")) == folder.count("/") + 1
        files = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                pathGlobFilter=self.pattern, maxFilesPerTrigger=self.files_per_batch
            )
            # Recursive lookup disables partition inference for subfolders such as "year=2019".
            .options(recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)
            .load(self.path)
            .filter(is_top_level & ~F.col("_metadata.file_name").contains(":"))
            .select(F.substring_index("path", "/", -1), "content")
            .toDF("file_path", "file_bytes")
        )
        writer = files.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=checkpoint).awaitTermination()

    def strays(
        self, processed_files: DataFrame, retry_paths: Iterable[str] = ()
    ) -> Iterator[DataFrame]:
        """Yield batches of the few files ``take_new`` skips: empty, hidden or in ``retry_paths``.

        Files whose ``file_path`` and current ``file_size`` are in ``processed_files`` are excluded.
        """
        folder = Location(self.spark, self.path)
        # The folder listing already covers empty and hidden files, so exclude them from the retries.
        retries = (
            file
            for file in ((path, folder.size_of(path)) for path in retry_paths)
            if not _is_ignored_file(*file)
        )
        candidates = chain(self._passed_over(folder), retries)
        while batch := list(islice(candidates, MAX_IGNORED_FILES_PER_BATCH)):
            batch_df = create_small_df(
                self.spark, batch, "file_path string, file_size bigint"
            )
            unprocessed = batch_df.join(
                processed_files, batch_df.columns, "left_anti"
            ).collect()
            if files := [(name, folder.read_bytes(name)) for name, _ in unprocessed]:
                yield create_small_df(
                    self.spark, files, "file_path string, file_bytes binary"
                )

    def _passed_over(self, folder: Location) -> Iterator[tuple[str, int]]:
        for name, size in folder.files():
            if fnmatchcase(name, self.pattern):
                if ":" in name:
                    log.warning("%s can't be opened until its name has no colon", name)
                elif _is_ignored_file(name, size):
                    yield name, size


def _is_ignored_file(name: str, size: int | None) -> bool:
    return not size or name.startswith(_HIDDEN_PREFIXES)
