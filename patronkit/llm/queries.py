"""Report queries that run each corpus operator over a full table in a data directory."""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.arrays import constant
from patronkit.llm import bpe, packing, pii, quality_rules
from patronkit.llm.additive import score_texts
from patronkit.llm.centroids import cluster_vectors
from patronkit.llm.conversations import conversation_examples
from patronkit.llm.html_text import extract_main_text
from patronkit.llm.language import fit_language_model
from patronkit.llm.line_quality import fit_line_model
from patronkit.llm.minhash import MinHashSettings, near_duplicate_groups
from patronkit.llm.nn_descent import near_duplicate_vectors
from patronkit.llm.ppm import PpmSettings, bits_per_symbol, fit_ppm_model
from patronkit.llm.resampling import resample
from patronkit.llm.secret_scan import DEFAULT_RULES, GENERIC_RULES, BlobScanStore
from patronkit.llm.unigram import fit_unigram_model
from patronkit.llm.vocabulary import read_tokenizer
from patronkit.runtime import scratch_path, spread
from patronkit.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
MIN_FILLER_TOKENS = 8
CONVERSATION_LIMITS = packing.SequenceLimits(tokens=4096, segments=8, loss_tokens=3072)
WORD_TOKENIZER = "word_bpe_49k.json"
GOOD_QUALITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each chunk's token ids and checksum."""
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    examples = packing.document_examples(
        docs, tokenizer, END_OF_DOCUMENT, deferred=True
    )
    return packing.pack(examples, fill_gaps_from=MIN_FILLER_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token sequences."""
    return pack_documents(_read_documents(spark, data_dir)).drop("token_ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's position in 4,096-token sequences, with loss on responses only."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    examples = conversation_examples(
        turns, read_tokenizer(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    packed_df = packing.pack(examples, CONVERSATION_LIMITS, id_column="example")
    checksums = {"ids_crc32": F.crc32("token_ids"), "mask_crc32": F.crc32("loss_mask")}
    report_df = packed_df.select("example.*", "*").withColumns(checksums)
    return report_df.drop("example", "token_ids", "loss_mask")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    model = fit_language_model(docs.filter(~_is_held_out()))
    return model.identify(spread(docs)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("language.code").alias("lang_pred"),
        "language.score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, using a new scan store in a scratch directory."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned_df = BlobScanStore(spark, scratch_path(spark, "blob-ledger")).scan(docs)
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    kinds = [rule.kind for rule in DEFAULT_RULES]
    return _span_report(
        scanned_df,
        "findings",
        kinds,
        generic_kinds,
        lambda span: span.kind.isin(generic_kinds),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    tokenized_df = bpe.round_trip(
        _read_documents(spark, data_dir), read_tokenizer(WORD_TOKENIZER)
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a shingle similarity threshold of 0.85."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashSettings(threshold=0.85)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses, IP addresses, card numbers and phone numbers in each document."""
    pii_df = pii.find_identifiers(_read_documents(spark, data_dir))
    return _span_report(
        pii_df, "identifiers", pii.PII_KINDS, pii.PII_KINDS, lambda span: span.is_plain
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return (
        fit_line_model(docs, labels)
        .score(spread(docs))
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "quality.score",
            (F.col("quality.score") >= GOOD_QUALITY_THRESHOLD)
            .cast("int")
            .alias("predicted"),
        )
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted rule vote."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality_rules.assess_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    return quality_df.select(
        "row.doc_id", *count_columns, "base_failed", "kept", "p_good"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(spread(read_corpus_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate links and groups per label at cosine similarity 0.98, with recall."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a PPM model and a word unigram model.

    Both models are trained without the 20% holdout.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=5, fold=1)
    train_df = docs.filter(~is_held_out)
    word_model = fit_unigram_model(train_df)
    models = {
        "words": word_model,
        "bytes": fit_ppm_model(train_df, settings=PpmSettings(as_words=True)),
    }
    return score_texts(docs, models).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("words.units").alias("n_tokens"),
        F.col("words.hits").alias("n_known"),
        F.lit(word_model.tokens).cast("bigint").alias("train_tokens"),
        F.col("words.log10").alias("base_score"),
        F.col("bytes.log10").alias("score"),
        bits_per_symbol(F.col("bytes")).alias("bits_per_byte"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark texts, and rank a 10% weighted sample."""
    return resample(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def embedding_centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with inertias and a hash of its centroid."""
    clustering = cluster_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": constant(clustering.inertias, "array<bigint>")[
                F.col("cluster")
            ],
            "inertia": F.lit(sum(clustering.inertias)).cast("bigint"),
            "centroid_sha256": constant(digests, "array<string>")[F.col("cluster")],
        }
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return whether ``doc_id`` hashes to the fixed test fold, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _span_report(
    docs: DataFrame,
    spans_column: str,
    kinds: Sequence[str],
    base_kinds: Sequence[str],
    is_base: Callable[[Column], Column],
) -> DataFrame:
    """Return per-kind counts and a hash of each document's base spans, plus all spans as text."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.struct(
                span.start,
                F.array_position(F.lit(list(kinds)), span.kind),
                span.end,
                F.concat_ws(":", span.kind, span.start, span.end).alias("entry"),
            ),
        )
        return F.array_join(F.sort_array(entries)["entry"], ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    base_spans = F.filter(spans_column, is_base)
    return docs.select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col(spans_column)).alias("spans"),
    )
