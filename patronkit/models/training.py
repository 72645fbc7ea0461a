"""Training data preparation: vector conversion, partitioning and summary statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.operators.blocks import vector_width, with_ml_vectors
from patronkit.runtime import materialize, estimate_partition_count

# Minimum number of rows, or of feature values, that justifies a task's fixed overhead.
MIN_ROWS_PER_TASK = 40_000
MIN_VALUES_PER_TASK = 12_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Materialised rows of ``label`` and MLlib ``features``, with summary statistics.

    ``fingerprint`` is the sum of the row hashes, which lets a resumed fit verify its input data.
    """

    rows: DataFrame
    size: int
    width: int
    least_label: float
    greatest_label: float
    mean_label: float
    fingerprint: str

    @classmethod
    def of(cls, examples: DataFrame, key: str) -> "TrainingSet":
        """Build a training set. ``examples`` is read twice, so it should be cheap to compute.

        Partitioning and sort order depend only on the data, so a given seed produces the same model
        for any input order and on any cluster.
        """
        stats = examples.agg(
            F.count("*"),
            F.max(vector_width(examples, "features")),
            F.min("label"),
            F.max("label"),
            F.avg("label"),
            F.sum(F.xxhash64(key, "label", "features").cast("decimal(20)")),
        ).first()
        size, width, *label_stats, hash_sum = (stat or 0 for stat in stats)

        num_partitions = max(
            estimate_partition_count(size, MIN_ROWS_PER_TASK),
            estimate_partition_count(size * width, MIN_VALUES_PER_TASK),
        )
        partitioned = (
            examples.select(key, "label", "features")
            .repartition(num_partitions, key)
            .sortWithinPartitions(key, "label", "features")
            .drop(key)
        )
        rows = materialize(with_ml_vectors(partitioned, "features"))
        return cls(rows, size, width, *label_stats, str(hash_sum))

    @property
    def is_learnable(self) -> bool:
        """Whether there are features and the label varies; if not, only the mean can be fitted."""
        return self.width > 0 and self.least_label < self.greatest_label
