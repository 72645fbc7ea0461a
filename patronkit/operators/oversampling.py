"""Minority-class oversampling for binary labels using SMOTE (Chawla et al. 2002).

Examples have a unique bigint id, a 0/1 ``label`` and a ``features`` vector. Neighbour search uses
Euclidean distance for dense vectors and cosine similarity for sparse term-weight vectors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.randomness import DEFAULT_SEED, random_below, uniform
from patronkit.functions.vectors import dense_between, sparse_between
from patronkit.operators.blocks import is_dense
from patronkit.operators.joins import salted_join
from patronkit.operators.neighbours import nearest_neighbours
from patronkit.operators.ordering import with_position
from patronkit.operators.sampling import class_sizes
from patronkit.operators.term_neighbours import SearchSettings, cosine_neighbours
from patronkit.runtime import materialize, create_small_df

NEIGHBOURS = 5


def generate_smote_rows(
    examples: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes, numbered from 1.

    Each row interpolates by a random fraction ``gap`` from a random minority row (``base_id``) to
    one of its nearest same-class neighbours (``neighbour_id``). The result is empty if the minority
    class has fewer than two rows.
    """
    spark = examples.sparkSession
    class_counts = {0: 0, 1: 0} | class_sizes(examples)
    minority_label = min(class_counts, key=class_counts.get)
    synthetic_count = max(class_counts.values()) - class_counts[minority_label]
    if class_counts[minority_label] < 2 or synthetic_count == 0:
        base_schema = "sample_no bigint, label int, base_id bigint, neighbour_id bigint, gap double"
        return create_small_df(
            spark, [], f"{base_schema}, features {dict(examples.dtypes)['features']}"
        )

    minority_df = examples.filter(F.col("label") == minority_label).select(
        F.col(key).alias("base_id"), "features"
    )
    base_df = with_position(minority_df, ["base_id"], "base_no")
    neighbour_features = base_df.select(
        F.col("base_id").alias("neighbour_id"), F.col("features").alias("end")
    )
    pairs = materialize(_find_neighbours(base_df, seed))
    pair_features = salted_join(pairs, neighbour_features, ["neighbour_id"]).join(
        base_df, "base_id"
    )

    neighbour_count = min(NEIGHBOURS, class_counts[minority_label] - 1)
    samples = spark.range(1, synthetic_count + 1).select(
        F.col("id").alias("sample_no"),
        random_below(class_counts[minority_label], seed, "base", "id").alias("base_no"),
        (random_below(neighbour_count, seed, "neighbour", "id") + 1)
        .cast("int")
        .alias("rank_no"),
        uniform(seed, "gap", "id").alias("gap"),
    )
    interpolate = dense_between if is_dense(examples, "features") else sparse_between
    return samples.join(pair_features, ["base_no", "rank_no"]).select(
        "sample_no",
        F.lit(minority_label).alias("label"),
        "base_id",
        "neighbour_id",
        "gap",
        interpolate(F.col("features"), F.col("end"), F.col("gap")).alias("features"),
    )


def _find_neighbours(base_df: DataFrame, seed: int) -> DataFrame:
    """Return ``base_id, rank_no, neighbour_id`` with the same number of neighbours for each row."""
    if is_dense(base_df, "features"):
        return nearest_neighbours(base_df, "base_id", "features", NEIGHBOURS, seed=seed)

    search_result = cosine_neighbours(
        base_df, "base_id", "features", NEIGHBOURS, SearchSettings(seed=seed)
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank_no", "neighbour_id")))[
        "neighbour_id"
    ]
    neighbour_lists = search_result.pairs.groupBy("base_id").agg(
        ranked_ids.alias("similar")
    )
    # Rows with no shared terms are equally distant, so pad short lists with the lowest ids.
    first_ids = [
        row.base_id for row in base_df.filter(F.col("base_no") <= NEIGHBOURS).collect()
    ]
    fallback_ids = F.array_remove(
        F.lit(sorted(first_ids)).cast("array<bigint>"), F.col("base_id")
    )
    padded_ids = F.slice(
        F.array_union(F.coalesce("similar", fallback_ids), fallback_ids), 1, NEIGHBOURS
    )
    return (
        base_df.join(neighbour_lists, "base_id", "left")
        .select("base_id", F.posexplode(padded_ids).alias("rank_no", "neighbour_id"))
        .withColumn("rank_no", F.col("rank_no") + 1)
    )


def oversample_minority(
    examples: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append SMOTE rows, whose ``key`` is their sample number and may overlap existing keys."""
    synthetic_df = generate_smote_rows(examples, key, seed).withColumnRenamed(
        "sample_no", key
    )
    columns = [key, "label", "features"]
    return examples.select(*columns).unionByName(
        materialize(synthetic_df.select(*columns))
    )
