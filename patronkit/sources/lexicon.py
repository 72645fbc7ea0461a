"""Word lists used for text cleaning and weak labelling."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from patronkit.runtime import collect_bounded
from patronkit.sources.tables import read_table

MAX_WORDS = 500_000


@dataclass(frozen=True)
class Lexicon:
    """Stop words, negators, polarities and lemmas.

    Lexicon size depends on the language, not the data volume. It is compiled into column
    expressions, so both batch and streaming jobs can clean and label text without a join.
    """

    stopwords: frozenset[str]
    negators: frozenset[str]
    polarities: Mapping[str, Decimal]
    lemmas: Mapping[str, str]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Lexicon":
        """Build a lexicon from a table of ``word, polarity, lemma, is_stopword, is_negator``."""
        rows = collect_bounded(df, MAX_WORDS, "a lexicon")
        return cls(
            stopwords=frozenset(row.word for row in rows if row.is_stopword),
            negators=frozenset(row.word for row in rows if row.is_negator),
            polarities={
                row.word: row.polarity for row in rows if row.polarity is not None
            },
            lemmas={row.word: row.lemma for row in rows if row.lemma is not None},
        )


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the ``lexicon`` table from ``data_dir``."""
    return Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
