"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names or null values. Every stage
handles empty DataFrames and reads texts of any length without truncation. The stages share
executors, so those that run Python code limit the session's Arrow batch size.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.llm.batches import limit_batch_bytes
from patronkit.llm.language import fit_language_model
from patronkit.llm.minhash import drop_near_duplicates
from patronkit.llm.pii import redact
from patronkit.llm.quality_rules import filter_by_quality
from patronkit.llm.queries import pack_documents, read_corpus_table
from patronkit.locations import Location
from patronkit.runtime import scratch_path, spread
from patronkit.session import build_session

SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages in the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a
    row from training; if all are null, every text containing a letter is kept. Duplicate rows get
    the same result. If the top two languages tie, the tied score is used.
    """
    limit_batch_bytes(spark)
    return fit_language_model(docs.select("doc_id", "text", "lang")).keep_identified(
        spread(docs)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass a weighted vote of the quality rules.

    Texts that are null, empty or under 50 words are dropped. Duplicate rows get the same result.
    A text that is equally likely to be high or low quality is kept.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 five-word shingle similarity, keeping each group's lowest ``doc_id``.

    Duplicate rows are reduced to one. Null IDs sort last, and null or empty texts never match.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace plain and obfuscated PII with placeholders, and update ``n_chars``.

    All rows are preserved, including duplicates. Null texts remain null.
    """
    limit_batch_bytes(spark)
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into 1,024-token sequences.

    A null or empty text yields only the end token, long texts are split, and duplicate rows are
    preserved. When several chunks fit equally well, the first in the pool is chosen.
    """
    limit_batch_bytes(spark)
    return pack_documents(spread(docs))


STAGES = [
    ("language_id", filter_language),
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run_into(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Apply the stages to ``documents``, and write each result as Parquet under ``output``.

    Completed stages are skipped, so an interrupted job resumes at the first incomplete stage.
    Each stage attempt writes to its own directory, so nothing is overwritten. An output
    directory that was initialised with different input files is rejected.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    manifest = {
        "folder": Location(spark, sf_dir).qualified(),
        "files": _files_fingerprint(docs),
    }
    if Location(spark, output).write_json_once("input.json", manifest) != manifest:
        raise ValueError(
            f"{output} holds the stages of other documents; name a new folder"
        )
    for name, stage in STAGES:
        stage_dir = Location(spark, f"{output}/{name}")
        if not any(stage_dir.find("*/_SUCCESS")):
            attempt_number = len(list(stage_dir.find("*"))) + 1
            writer = stage(spark, docs, sf_dir).write.option(
                SUCCESS_MARKER_CONFIG_KEY, True
            )
            writer.parquet(f"{output}/{name}/attempt-{attempt_number}")
        successful_attempt = next(stage_dir.find("*/_SUCCESS")).removesuffix(
            "/_SUCCESS"
        )
        docs = spark.read.parquet(f"{output}/{name}/{successful_attempt}")
    return docs


def _files_fingerprint(df: DataFrame) -> str:
    """Hash the source files' names, sizes and modification times without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata.file_name, metadata.file_size, metadata.file_modification_time
    )
    return str(
        df.select(file_hash.cast("decimal(20)").alias("mark"))
        .agg(F.sum("mark"))
        .first()[0]
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in a new scratch directory and return the packed chunks."""
    return run_into(spark, sf_dir, scratch_path(spark, "corpus-pipeline"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run_into.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    args = parser.parse_args()
    run_into(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
