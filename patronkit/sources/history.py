"""Parquet history tables with one partition per run."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronkit.locations import Location
from patronkit.runtime import create_small_df

Run = date | int | str

_COMPLETE_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class History:
    """A Parquet table at ``path``, partitioned by ``run_column``.

    A run is committed only when its write completes, so readers never see partial output from a
    failed job. Rewriting a run overwrites only that partition. If ``schema`` is set, a table with
    no runs reads as an empty DataFrame.
    """

    spark: SparkSession
    path: str
    run_column: str
    schema: str | None = None

    def runs(self) -> list[str]:
        """Return the partition values of all committed runs, sorted as strings."""
        prefix = f"{self.run_column}="
        suffix = f"/{_COMPLETE_MARKER}"
        markers = Location(self.spark, self.path).find(f"{prefix}*{suffix}")
        return sorted(
            marker.removeprefix(prefix).removesuffix(suffix) for marker in markers
        )

    def write(self, df: DataFrame, run: Run, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to the partition for ``run``. Empty runs are also recorded."""
        (
            df.drop(self.run_column)
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._folder(run), partitionBy=list(partition_by) or None)
        )

    def read(self, runs: Iterable[Run] | None = None) -> DataFrame:
        """Read the given runs (all committed runs by default), including ``run_column``."""
        folders = [self._folder(run) for run in (self.runs() if runs is None else runs)]
        if not folders:
            if self.schema is None:
                raise FileNotFoundError(f"no finished run in {self.path}")
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.load(folders, "parquet", self.schema, basePath=self.path)

    def _folder(self, run: Run) -> str:
        return f"{self.path}/{self.run_column}={run}"
