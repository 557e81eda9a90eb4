"""Predefined queries over a directory containing the ``documents`` table: doc_id, text, lang, source and n_chars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import unigram
from tabprep.llm.identifiers import PERSONAL_RULES
from tabprep.llm.language import fit_languages, identify_languages
from tabprep.llm.near_duplicates import find_near_duplicates
from tabprep.llm.packing import pack
from tabprep.llm.personal_data import find_personal_data
from tabprep.llm.repetition import COUNTS, apply_quality_rules
from tabprep.llm.sharding import fit_shards
from tabprep.llm.suffix_tree import fit_suffix_tree
from tabprep.llm.tokens import count_tokens, load_encoding, vocabulary_path

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of a document's id assigns it to ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest id, and whether the document is kept."""
    return find_near_duplicates(read_documents(spark, sf_dir)).components()


def suffix_tree_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text's likelihood under a suffix tree fitted on 80% of the documents and under a unigram baseline."""
    documents = read_documents(spark, sf_dir).select(
        "doc_id", in_fold(1, 5).alias("held_out"), "text"
    )
    tree = fit_suffix_tree(documents.filter("NOT held_out"))
    scores = tree.score(documents).withColumn(
        "train_tokens", F.lit(tree.n_tokens).cast("long")
    )
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "mean_depth"
    )


def piece_encodings(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each text as SentencePiece ids and check whether decoding them restores the text."""
    model = unigram.UnigramModel.load(vocabulary_path(PIECE_VOCABULARY, tokenizers))
    decoded = unigram.decode(
        unigram.encode(read_documents(spark, sf_dir), model), model
    )
    round_trip = F.col("decoded").eqNullSafe(F.col("text"))
    return decoded.select(
        "doc_id",
        "piece_ids",
        "n_pieces",
        "n_byte_pieces",
        round_trip.alias("round_trip"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the personal data in each text: counts and a digest of the rule matches, and all spans as a string.

    Spans learned from context are labelled ``identifier`` to distinguish them from rule matches.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(
                ":",
                F.when(span.learned, "identifier").otherwise(span.kind),
                span.start,
                span.end,
            )

        return F.array_join(F.transform(spans, format_span), ",")

    def filter_rule_matches(*kinds: str) -> Column:
        return F.filter("spans", lambda span: ~span.learned & span.kind.isin(*kinds))

    kinds = [rule.kind for rule in PERSONAL_RULES]
    annotated = find_personal_data(read_documents(spark, sf_dir)).annotated()
    return annotated.select(
        "doc_id",
        *(
            F.size(filter_rule_matches(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_rule_matches(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span.learned))
        .cast("long")
        .alias("n_learned"),
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size and similar language, source and length.

    Shards are balanced by bytes, so assignments may change when a shard is added and ``grown_shard`` is null.
    """
    manifest = fit_shards(
        read_documents(spark, sf_dir), SHARD_DIMENSIONS, n_shards=SHARDS
    ).manifest()
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def plan_batches(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Count each document's tokens, plus one end-of-document token, and assign its sequences to batches."""
    token_counts = count_tokens(
        documents, load_encoding(vocabulary_path(BYTE_PAIR_VOCABULARY, tokenizers))
    )
    return pack(
        token_counts.select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens"))
    ).drop("n_tokens")


def length_bucket_batches(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each training sequence's token range within its document and its batch assignment."""
    return plan_batches(read_documents(spark, sf_dir), tokenizers)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each text's main language and number of language switches, training on 75% of the documents."""
    documents = read_documents(spark, sf_dir).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "text", "lang"
    )
    predictions = identify_languages(
        documents, fit_languages(documents.filter("NOT held_out"))
    )
    n_switches = F.greatest(F.size("lang_spans") - 1, F.lit(0)).cast("long")
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", n_switches.alias("n_switches")
    )


def repetition_quality_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each text passes the length and repetition rules, with the underlying counts and ratios."""
    results = apply_quality_rules(
        read_documents(spark, sf_dir).select("doc_id", "text")
    ).drop("text")
    leading_columns = ["doc_id", *COUNTS, "base_failed", "kept", "failed_rule"]
    return results.select(
        *leading_columns,
        *(name for name in results.columns if name not in leading_columns),
    )
