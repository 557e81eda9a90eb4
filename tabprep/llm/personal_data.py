"""Personal data (PII) detection by bootstrapping: learn context patterns from known identifiers to find new ones.

Seeds are matches of strict format rules. Every identifier-like token in the corpus is linked to the lexical patterns
it occurs in, and confidence is propagated over that bipartite graph (Agichtein and Gravano, "Snowball", 2000). A
pattern is trusted only if it predicts one kind of identifier, which excludes generic contexts such as "the {}". Only
built-in Spark functions are used, and the texts are searched once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.execution.frames import create_report_df
from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import store
from tabprep.functions.sql import quote, quote_all
from tabprep.llm.columns import bind, join_lookups_by_keys, sanitize_utf8, unpack_row
from tabprep.llm.identifiers import SEED_RULES, PLACEHOLDER, SeedRule, extract_mentions
from tabprep.llm.spans import replace_all
from tabprep.operators.convergence import warn_unconverged

# Key names that credentials are assigned to. Credentials have no fixed format that could serve as a seed.
CREDENTIAL_NAMES = ("password", "passwd", "secret", "token", "apikey", "_ key")
SEED_PATTERNS = {
    f"{name} {sign} {PLACEHOLDER}": "secret"
    for name in CREDENTIAL_NAMES
    for sign in "=:"
}
# Confidences increase towards a limit. They have converged once an iteration raises their sum by less than this.
CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Bootstrapping:
    """Bootstrapping seeds and the thresholds for trusting a pattern.

    Attributes:
        rules: Format rules whose matches are used as seeds.
        patterns: Seed patterns, mapped to the kind each predicts. If a pattern ends in the placeholder, the whole
            value is captured regardless of its characters and length.
        min_support: Minimum total confidence of the distinct identifiers of one kind that a pattern matches.
        min_confidence: Minimum ratio of that support to the number of distinct values the pattern matches.
        doubt: Smoothing pseudocount of unknown values added to every pattern, so that rare patterns score lower.
        max_rounds: Optional iteration limit, which bounds an identifier's distance from the seeds. Reaching it before
            convergence emits a warning. Without it, only ``min_support`` and ``min_confidence`` limit semantic drift.
    """

    rules: Sequence[SeedRule] = SEED_RULES
    patterns: Mapping[str, str] = field(default_factory=SEED_PATTERNS.copy)
    min_support: float = 5.0
    min_confidence: float = 0.6
    doubt: float = 3.0
    max_rounds: int | None = None


@dataclass(frozen=True)
class PersonalData:
    """The personal data detected in a table.

    Attributes:
        patterns: Trusted context patterns, with columns ``pattern``, ``kind`` and ``confidence``.
        spans: Detected spans for each distinct text that has any, keyed by the text's digest.
    """

    table: DataFrame
    text: str
    patterns: DataFrame
    spans: Lookup

    def annotated(self) -> DataFrame:
        """Return the table with a ``spans`` column, sorted by start and then rule, and empty for a null or clean text.

        Each span has ``start`` and ``end`` in code points, ``kind``, ``confidence``, and ``learned``, which is false
        for rule matches. Spans detected in different ways may overlap.
        """
        return unpack_row(self._with_spans(), {"spans": F.coalesce("spans", F.array())})

    def redacted(self) -> DataFrame:
        """Return the table with each span replaced by its kind, e.g. ``[EMAIL]``. Clean and null texts are unchanged."""
        fields = {name: F.col(f"row.{quote(name)}") for name in self.table.columns}
        masked = bind(
            F.make_valid_utf8(fields[self.text]),
            lambda text: replace_all(
                text,
                F.col("spans"),
                lambda span: F.format_string("[%s]", F.upper(span.kind)),
            ),
        )
        text = F.when(F.col("spans").isNotNull(), masked).otherwise(fields[self.text])
        return unpack_row(self._with_spans(), {self.text: text}).select(
            *quote_all(fields)
        )

    def _with_spans(self) -> DataFrame:
        return join_lookups_by_keys(
            self.table, {"digest": _digest(sanitize_utf8(self.text))}, self.spans
        )


def find_personal_data(
    df: DataFrame,
    text: str = "text",
    seeds: DataFrame | None = None,
    settings: Bootstrapping = Bootstrapping(),
) -> PersonalData:
    """Search all texts and bootstrap until no new identifiers are found and the confidences converge.

    Support is counted over distinct identifiers, so neither duplicate texts nor a frequently repeated address can
    inflate a pattern's score. Confidence ties between kinds go to the name that sorts last.

    Args:
        seeds: Additional known identifiers, such as customer numbers, with columns ``value`` and ``kind``.
    """
    texts = df.select(sanitize_utf8(text).alias("text"))
    raw_mentions = texts.select(
        "text",
        F.inline(
            bind(
                F.col("text"), lambda text_col: _mentions_by_digest(text_col, settings)
            )
        ),
    )
    mentions = store(raw_mentions.drop("text").distinct())
    graph = store(
        mentions.table.select(
            "value", F.explode("patterns").alias("pattern")
        ).distinct()
    )
    all_seeds = mentions.table.select("value", "kind")
    all_seeds = (
        all_seeds
        if seeds is None
        else all_seeds.unionByName(seeds.select("value", "kind"))
    ).dropna()
    patterns, identifiers = _bootstrap(
        graph.table, all_seeds.withColumn("confidence", F.lit(1.0)), settings
    )

    outer_mentions = mentions.table.filter(~F.col("nested")).withColumnRenamed(
        "kind", "format"
    )
    matched_mentions = join_lookups(outer_mentions, identifiers).filter(
        F.col("kind").isNotNull()
    )
    is_learned = F.col("rule") >= len(settings.rules)
    span = F.struct(
        "start",
        "end",
        F.coalesce("format", "kind").alias("kind"),
        "confidence",
        is_learned.alias("learned"),
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule", span.alias("span")))
    )
    spans = Lookup.build(
        matched_mentions.groupBy("digest").agg(sorted_spans["span"].alias("spans")),
        ["digest"],
    )
    mentions.discard()
    graph.discard()
    return PersonalData(df, text, patterns, spans)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _mentions_by_digest(text: Column, settings: Bootstrapping) -> Column:
    def add_digest(mentions: Column) -> Column:
        with_digest = bind(
            _digest(text),
            lambda digest: F.transform(
                mentions, lambda mention: mention.withField("digest", digest)
            ),
        )
        return F.when(mentions.isNotNull(), with_digest)

    return bind(extract_mentions(text, settings.rules, settings.patterns), add_digest)


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: Bootstrapping
) -> tuple[DataFrame, Lookup]:
    """Alternately score patterns by their identifiers and identifiers by their best pattern.

    An iteration with no new identifiers does not imply convergence, since rising confidences can still push a pattern
    over its threshold. Confidences never decrease and never exceed 1, so the loop terminates.
    """
    seed_patterns = [
        (pattern, kind, 1.0) for pattern, kind in settings.patterns.items()
    ]
    patterns = create_report_df(
        graph.sparkSession,
        seed_patterns,
        "pattern string, kind string, confidence double",
    )
    cleanup_stack = ExitStack()
    identifiers = _build_max_confidence_lookup(seeds, "value", cleanup_stack)
    n_known, confidence = _summarize_identifiers(identifiers)
    for _ in count() if settings.max_rounds is None else range(settings.max_rounds):
        with cleanup_stack.pop_all():
            scored_patterns = patterns.unionByName(
                _score_patterns(graph, identifiers, settings)
            )
            trusted_patterns = _build_max_confidence_lookup(
                scored_patterns, "pattern", cleanup_stack
            )
            scored_identifiers = identifiers.table.unionByName(
                join_lookups(graph, trusted_patterns).drop("pattern").dropna()
            )
            patterns, identifiers = (
                trusted_patterns.table,
                _build_max_confidence_lookup(
                    scored_identifiers, "value", cleanup_stack
                ),
            )
        (prev_n_known, prev_confidence), (n_known, confidence) = (
            n_known,
            confidence,
        ), _summarize_identifiers(identifiers)
        if (
            n_known == prev_n_known
            and confidence - prev_confidence < CONVERGENCE_TOLERANCE
        ):
            break
    else:
        warn_unconverged("The search for personal data", settings.max_rounds)
    return patterns, identifiers


def _summarize_identifiers(identifiers: Lookup) -> tuple[int, float]:
    return identifiers.table.agg(
        F.count("*"), F.zeroifnull(F.sum("confidence"))
    ).first()


def _score_patterns(
    graph: DataFrame, identifiers: Lookup, settings: Bootstrapping
) -> DataFrame:
    by_kind = join_lookups(graph, identifiers).groupBy("pattern", "kind")
    support_by_kind = by_kind.agg(
        F.sum("confidence").alias("support"), F.count("*").alias("n")
    )
    best = support_by_kind.groupBy("pattern").agg(
        F.max(F.struct("support", "kind")).alias("best"), F.sum("n").alias("n")
    )
    # Round so that floating-point summation order cannot change the outcome for a pattern at the threshold.
    support = F.round("best.support", 9)
    confidence = support / (F.col("n") + settings.doubt)
    is_trusted = (support >= settings.min_support) & (
        confidence >= settings.min_confidence
    )
    return best.filter(is_trusted).select(
        "pattern", "best.kind", confidence.alias("confidence")
    )


def _build_max_confidence_lookup(
    candidates: DataFrame, key: str, cleanup_stack: ExitStack
) -> Lookup:
    best = candidates.groupBy(key).agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    stored = store(best.select(key, "best.kind", "best.confidence"))
    cleanup_stack.callback(stored.discard)
    return Lookup(stored.table, {key: quote(key)}, stored.n_bytes)
