"""Incremental credential scanning across every version of every file.

A file version is identified by the SHA-256 of its text, and a rule by a hash of its definition. A
scan store records which rule versions have scanned each blob and what they found. Each run scans
only the (blob, rule version) pairs missing from the store, then joins the findings back to every
path that references the blob.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronkit.llm.batches import sanitize_text
from patronkit.llm.graph import is_broadcastable
from patronkit.locations import Location
from patronkit.operators.joins import salted_join
from patronkit.runtime import store

FINDINGS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, rule_version: string>>"
)
LEDGER_SCHEMA = f"blob_id binary, rule_versions array<string>, findings {FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping regex matches.

    The pattern must be valid in both Python and RE2. A match is dropped if its capture group
    ``value_group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.pattern}\n{self.value_group}\n{self.min_length}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield each match's start and exclusive end offset, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.value_group]) >= self.min_length:
                yield match.span()


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of key files, signed tokens and HTTP credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    # Match and then drop a bare JWT header, to avoid rescanning it from every "-eyJ" it contains.
    Rule(
        "web_token",
        r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{8,}|)",
        value_group=1,
        min_length=1,
    ),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_|glpat-|xox[abpr]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Rule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class BlobScanStore:
    """An append-only Parquet table of completed scans. It stores offsets, never the secrets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def entries(self) -> DataFrame | None:
        """Return one row per blob and run that scanned it, or None before the first run."""
        if not any(Location(self._spark, self._path).find("*.parquet")):
            return None
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._path)

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        text: str = "text",
    ) -> DataFrame:
        """Scan ``versions`` incrementally, replacing its text with ``blob_id`` and ``findings``.

        Findings are sorted by position and limited to ``rules``. A null text is treated as the
        empty blob. Other columns, such as path and revision, pass through unchanged, duplicate rows
        are preserved, and existing ``blob_id`` and ``findings`` columns are overwritten. Long texts
        are not truncated, findings from different rules at the same position are all kept, and
        empty input gives empty output.
        """
        blob_id = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
        paths = store(versions.withColumn("blob_id", blob_id).drop(text, "findings"))
        blobs = versions.select(blob_id.alias("blob_id"), F.col(text).alias("text"))
        _scan_blobs(self._unseen(blobs, paths, rules), rules).write.parquet(
            self._path, "append"
        )

        active_versions = [rule.version for rule in rules]
        findings_df = (
            self.entries()
            .select("blob_id", F.explode("findings").alias("finding"))
            .where(F.col("finding.rule_version").isin(active_versions))
            .groupBy("blob_id")
            .agg(F.sort_array(F.collect_set("finding")).alias("findings"))
        )
        keyed_df = paths.select("blob_id", F.struct("*").alias("row"))
        return salted_join(keyed_df, findings_df, ["blob_id"], "left").select(
            "row.*",
            F.coalesce("findings", F.array().cast(FINDINGS_TYPE)).alias("findings"),
        )

    def _unseen(
        self, blobs: DataFrame, paths: DataFrame, rules: Sequence[Rule]
    ) -> DataFrame:
        """Return deduplicated blobs that need scanning, with their pending ``rule_versions``."""
        active_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
        entries = self.entries()
        if entries is None:
            return blobs.dropDuplicates(["blob_id"]).withColumn(
                "rule_versions", active_versions
            )

        applied_versions = F.flatten(F.collect_list("rule_versions"))
        pending_df = store(
            paths.select("blob_id", F.lit(True).alias("is_present"))
            .unionByName(entries.drop("findings"), allowMissingColumns=True)
            .groupBy("blob_id")
            .agg(
                F.max("is_present").alias("is_present"),
                F.array_except(active_versions, applied_versions).alias("due"),
            )
            .where(F.col("is_present") & (F.size("due") > 0))
            .select("blob_id", F.col("due").alias("rule_versions"))
        )
        # Both branches deduplicate map-side before the shuffle. When few blobs are pending, a
        # broadcast join selects them during the table scan.
        if is_broadcastable(pending_df):
            return blobs.join(F.broadcast(pending_df), "blob_id").dropDuplicates(
                ["blob_id"]
            )
        return blobs.dropDuplicates(["blob_id"]).join(pending_df, "blob_id")


def _scan_blobs(pending_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs into store entries. RE2 prefilters the texts; Python finds the match offsets."""
    schema = to_arrow_schema(StructType.fromDDL(LEDGER_SCHEMA))
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            pending_versions = batch["rule_versions"]
            findings = [[] for _ in range(len(batch))]
            for version, rule in rules_by_version.items():
                rows = pending_versions.value_parent_indices().filter(
                    pc.equal(pending_versions.flatten(), version)
                )
                pending_texts = texts if len(rows) == len(texts) else texts.take(rows)
                for row in np.unique(
                    rows.filter(pc.match_substring_regex(pending_texts, rule.pattern))
                ):
                    spans = rule.spans(texts[row].as_py())
                    findings[row] += [(*span, rule.kind, version) for span in spans]
            yield pa.record_batch(
                [batch["blob_id"], pending_versions, findings], schema=schema
            )

    return pending_df.withColumn("text", sanitize_text("text")).mapInArrow(
        scan_batches, LEDGER_SCHEMA
    )
