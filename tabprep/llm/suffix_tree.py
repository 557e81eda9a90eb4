"""Language model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model. A longer context becomes a node only if its next-token distribution diverges
significantly from that of its suffix, so the tree is deep only where the corpus justifies it. A node estimates its
frequent successors from discounted counts, and backs off to its suffix for the remaining probability mass. Each
token is scored at the deepest node that matches a suffix of the preceding tokens.

The tree is stored as a table that grows with the corpus. Each row holds the log-probability increment of one step
down the tree, so the steps from the root to a token's longest matching context sum to its log-probability there,
regardless of where or in what order they are looked up. The most frequent rows are broadcast and the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.execution.scratch import StoredTable, store_and_release
from tabprep.llm.arrays import (
    HashIndex,
    factorize,
    list_sums,
    mix64,
    list_parent_indices,
    run_starts,
    sort_hashes,
)
from tabprep.llm.bundles import (
    Records,
    bundle,
    bundle_schema,
    bundle_by_key,
    find_bundle_offsets,
    compute_group_count,
    assign_groups,
    locate,
    meet,
    n_keys,
    pack,
    repeat_per_key,
    unpack_values,
)
from tabprep.llm.columns import (
    Columns,
    append_arrow_columns,
    passthrough_columns,
    iter_slices,
    sanitize_utf8,
    unpack_row,
)
from tabprep.llm.grams import (
    GRAM_BUNDLE_SCHEMA,
    WALKED_BYTES,
    Codebook,
    BloomFilter,
    TokenStream,
    count_grams,
    count_words,
    extend_key,
    subgram_keys,
    keys_of,
    build_frequency_filter,
)
from tabprep.llm.numbering import store_with_serial_ids

ROOT_PSEUDOCOUNT = 0.5
# Broadcast size budget. A word needs only its key and count, and a non-root step needs its key and gains.
BROADCAST_BYTES = 40 << 20
WORD_BYTES, CONTEXT_BYTES = 12, 17
# A step's contributions to a text's totals: in-vocabulary token count, summed context length, and log10 probability
# at the root and below the root.
STEP_FIELDS = ("known", "depth", "root_gain", "context_gain")
# Texts are scored in enough batches that each batch joins about this many keys per token of the full table.
JOINED_KEYS_PER_TOKEN = 0.25
# Join group sizing: the training tokens whose repeated n-grams share a group, and the keys looked up per group.
TOKENS_PER_GROUP = 1 << 20
KEYS_PER_GROUP = 1 << 19

# Each bundle in a tested level holds one record kind. ``gram``: a successor and its probability, for the next level.
# ``step``: a step of a context that passed the divergence test. ``need``: the key of a subcontext that such a context
# requires. ``spare``: a step of a failed context, stored in that context's group in case a ``need`` references it.
_STEP_RECORD_FIELDS = ("key", "count", "gain", "depth")
_FIELDS_BY_KIND = {
    "gram": ("key", "count", "own"),
    "step": _STEP_RECORD_FIELDS,
    "need": ("key",),
    "spare": (*_STEP_RECORD_FIELDS, "context"),
}
_LEVEL_SCHEMA = "group long, " + ", ".join(
    f"{kind} struct<{', '.join(f'{name}: binary' for name in names)}>"
    for kind, names in _FIELDS_BY_KIND.items()
)
_TREE_SCHEMA = "group long, count long, known long, depth long, key binary, gain binary"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters that control tree depth, smoothing and pruning.

    Attributes:
        max_depth: Maximum context length in tokens.
        min_count: Minimum number of times a token must follow a context to get its own probability there. At 2,
            every repeated n-gram reaches the divergence test; a successor seen once gains less than its penalty.
            The root keeps every word regardless of frequency.
        discount: Absolute discount subtracted from each such count to reserve mass for other tokens; between 0 and 1.
        strictness: Penalty multiplier. A context is kept if its log-likelihood gain over its suffix exceeds
            ``strictness * log(corpus size) / 2`` per successor. 1 gives the Bayesian information criterion.
    """

    max_depth: int = 3
    min_count: int = 2
    discount: float = 0.75
    strictness: float = 1.0

    def __post_init__(self) -> None:
        if self.max_depth < 1 or self.min_count < 1 or not 0 < self.discount < 1:
            raise ValueError(
                "max_depth and min_count must be positive, and discount between 0 and 1"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    Attributes:
        bundles: The :attr:`steps` in ``n_groups`` groups. Steps in a bundle share ``count``, ``known`` and ``depth``.
        n_tokens: Number of training tokens, including one end-of-text token per text.
        n_distinct: Number of distinct training tokens.
    """

    bundles: DataFrame
    n_groups: int
    n_tokens: int
    n_distinct: int
    max_depth: int

    @property
    def steps(self) -> DataFrame:
        """One row per word, node and node successor, with its ``key``, ``count`` and :data:`STEP_FIELDS`."""

        def unpack_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["key"])
            ):
                yield pa.record_batch(
                    {
                        "key": unpack_values(chunk["key"]),
                        "count": repeat_per_key(chunk, "count"),
                        **_get_step_contributions(chunk),
                    }
                )

        schema = "key long, count long, known long, depth long, root_gain double, context_gain double"
        return self.bundles.mapInArrow(unpack_bundles, schema)

    def score(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text column with its scores. Null text is treated as empty, so only its end token is scored.

        - ``n_tokens``: the word count plus one end-of-text token. ``n_known``: the tokens seen in training.
        - ``score``: the log10 probability of the text. ``base_score``: the same under the unigram model.
        - ``mean_depth``: the mean length of the contexts used to score the tokens.
        """
        packed_df = df.select(
            F.struct(*passthrough_columns(df, [text]), F.lit(0).alias("score")).alias(
                "row"
            ),
            sanitize_utf8(text),
        )
        totals_df = self._sum_steps(packed_df.toDF("row", "text"))
        oov_log_prob = math.log10(
            ROOT_PSEUDOCOUNT / _root_mass(self.n_tokens, self.n_distinct)
        )
        base_score = F.col("n_tokens") * oov_log_prob + F.col("root_gain")
        score_cols = {
            "n_tokens": F.col("n_tokens"),
            "n_known": F.col("known").cast("long"),
            "base_score": base_score,
            "score": base_score + F.col("context_gain"),
            "mean_depth": F.col("depth") / F.col("n_tokens"),
        }
        return unpack_row(totals_df, score_cols)

    def _sum_steps(self, df: DataFrame) -> DataFrame:
        step_bytes = WORD_BYTES * F.col(
            "known"
        ) + CONTEXT_BYTES * _is_below_root().cast("int")
        is_common = build_frequency_filter(
            self.bundles, step_bytes * n_keys(), BROADCAST_BYTES
        )
        common_df = self.bundles.filter(is_common)
        rare_df = self.bundles.filter(~is_common)
        rare_filter = BloomFilter.build(rare_df)
        traverse = self._walker(common_df, rare_filter)
        n_rare_occurrences = rare_df.agg(F.sum(F.col("count") * n_keys())).first()[0]
        if not n_rare_occurrences:
            return traverse(df)
        n_batches = math.ceil(
            (
                n_rare_occurrences / self.n_tokens
                + self.max_depth * rare_filter.false_share
            )
            / JOINED_KEYS_PER_TOKEN
        )
        batches = (
            df.filter(F.pmod(F.xxhash64("text"), F.lit(n_batches)) == batch_id)
            for batch_id in range(n_batches)
        )
        return reduce(
            DataFrame.union,
            (
                _add_rare_steps(traverse(batch_df), rare_df, self.n_groups)
                for batch_df in batches
            ),
        )

    def _walker(
        self, common_df: DataFrame, rare_filter: BloomFilter
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a transform that traverses the tree per token, summing common steps and listing candidate rare keys."""
        words = common_df.filter("known > 0").select("key", "count").toArrow()
        counts = repeat_per_key(words, "count")
        words = _build_key_index(
            unpack_values(words["key"]),
            counts.astype(np.min_scalar_type(counts.max(initial=0))),
        )
        non_root = (
            common_df.filter(_is_below_root())
            .selectExpr("key", "tinyint(depth) AS depth", "gain")
            .toArrow()
        )
        non_root = (
            unpack_values(non_root["key"]),
            repeat_per_key(non_root, "depth"),
            unpack_values(non_root["gain"], float),
        )
        non_root = _build_key_index(*non_root)
        broadcast_lookups = common_df.sparkSession.sparkContext.broadcast(
            (*words, *non_root)
        )
        max_ngram_length = self.max_depth + 1

        def traverse_slice(texts: pa.Array) -> Columns:
            stream, (word_index, word_counts, step_index, depths, gains) = (
                TokenStream.of(texts),
                broadcast_lookups.value,
            )
            sums = {name: np.zeros(len(texts)) for name in STEP_FIELDS}
            rare_candidates = []

            def visit(length: int, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
                positions = step_index.find(keys)
                found = positions >= 0
                contributions = {
                    "depth": depths[positions],
                    "context_gain": gains[positions],
                }
                if length == 1:
                    unigram_counts = word_counts[word_index.find(keys)]
                    found = unigram_counts > 0
                    contributions |= {
                        "known": found,
                        "root_gain": _root_gain(unigram_counts),
                    }
                offsets = np.searchsorted(ends, stream.offsets)
                for name, values in contributions.items():
                    sums[name] += list_sums(values, offsets)
                missing_indices = np.flatnonzero(~found)
                candidate_indices = missing_indices.compress(
                    rare_filter.may_contain(keys[missing_indices])
                )
                rare_candidates.append(
                    (ends[candidate_indices], keys[candidate_indices])
                )
                found[candidate_indices] = True
                return found

            stream.walk(max_ngram_length, visit)
            ends, keys = map(np.concatenate, zip(*rare_candidates))
            order = np.argsort(ends, kind="stable")
            rare_keys = pack(keys[order], np.searchsorted(ends[order], stream.offsets))
            return {
                "n_tokens": np.diff(stream.offsets) - 1,
                **sums,
                "rare_keys": rare_keys,
            }

        schema = ", ".join(
            [
                "n_tokens long",
                *(f"{name} double" for name in STEP_FIELDS),
                "rare_keys binary",
            ]
        )
        return lambda df: append_arrow_columns(
            df, [F.col("text")], traverse_slice, schema, WALKED_BYTES
        ).drop("text")


def _add_rare_steps(df: DataFrame, rare_df: DataFrame, n_groups: int) -> DataFrame:
    """Look up each row's ``rare_keys`` and add the matching steps to its totals. Only the result remains on disk.

    Lookup keys and results are shuffled in bundles, so each text yields one row regardless of how many groups it
    queries. Groups that would receive too many keys are salted, with the group's steps replicated for each salt.
    """
    stored_input = store_with_serial_ids(df)
    n_lookups = stored_input.n_bytes // 8
    n_salts = 1 + n_lookups // (n_groups * KEYS_PER_GROUP)
    n_text_groups = compute_group_count(n_lookups, KEYS_PER_GROUP)

    def look_up_steps(requests: pa.Table, steps: pa.Table) -> pa.Table:
        positions = locate(steps, unpack_values(requests["key"]))
        serial_ids, positions = (
            unpack_values(requests["serial"])[positions >= 0],
            positions[positions >= 0],
        )
        sums = _sum_by_text(
            serial_ids,
            {
                name: values[positions]
                for name, values in _get_step_contributions(steps).items()
            },
        )
        return bundle(mix64(sums["serial"]), n_text_groups, sums)

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        contributions = {
            f"rare_{name}": unpack_values(partial_sums[name], float)
            for name in STEP_FIELDS
        }
        return pa.table(
            _sum_by_text(unpack_values(partial_sums["serial"]), contributions)
        )

    base_group = F.col("group") * n_salts
    requests_df = bundle_by_key(
        stored_input.table.selectExpr("serial", "rare_keys AS key"), n_groups
    )
    requests_df = requests_df.withColumn(
        "group", base_group + F.pmod(F.xxhash64("serial"), F.lit(n_salts))
    )
    replicated_df = rare_df.withColumn(
        "group", F.explode(F.sequence(base_group, base_group + n_salts - 1))
    )
    grouped_sums = meet(
        requests_df, replicated_df, look_up_steps, bundle_schema("serial", *STEP_FIELDS)
    ).groupBy("group")
    rare_sums_df = grouped_sums.applyInArrow(
        merge_partial_sums,
        ", ".join(["serial long", *(f"rare_{name} double" for name in STEP_FIELDS)]),
    )
    joined_df = stored_input.table.drop("rare_keys").join(
        rare_sums_df.hint("merge"), "serial", "left"
    )
    totals = (
        (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name) for name in STEP_FIELDS
    )
    stored_totals = store_and_release(joined_df.select("row", "n_tokens", *totals))
    stored_input.discard()
    return stored_totals.table


def fit_suffix_tree(
    df: DataFrame, text: str = "text", settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on all texts, with one scan per n-gram length.

    Null text is treated as empty, and texts are not deduplicated. An empty input produces a tree that maps every
    token to the single out-of-vocabulary token, with probability 1.
    """
    texts_df = df.select(sanitize_utf8(text).alias("text"))
    text_bytes = texts_df.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    words = store_and_release(count_words(texts_df, text_bytes))
    n_tokens = words.table.agg(F.zeroifnull(F.sum("count"))).first()[0]
    frequent_words_df = words.table.filter(F.col("count") >= settings.min_count)

    n_groups = compute_group_count(n_tokens, TOKENS_PER_GROUP)
    codebook = Codebook.build(frequent_words_df)
    divergence_test = _DivergenceTest(
        codebook,
        n_groups,
        settings.discount,
        settings.strictness * math.log(max(n_tokens, 1)) / 2,
    )
    unigram_prob = (F.col("count") + ROOT_PSEUDOCOUNT) / _root_mass(
        n_tokens, words.n_rows
    )
    lower_order_df = bundle_by_key(
        frequent_words_df.withColumn("own", unigram_prob), n_groups
    )
    levels, bloom_filters = [], []
    for depth in range(1, settings.max_depth + 1):
        bloom_filters.append(BloomFilter.build(lower_order_df))
        ngrams = store_and_release(
            count_grams(
                texts_df,
                text_bytes,
                [*bloom_filters],
                settings.min_count,
                codebook,
                n_groups,
            )
        )
        levels.append(
            store_and_release(
                divergence_test.followers(
                    ngrams.table, lower_order_df, depth, depth == settings.max_depth
                )
            )
        )
        ngrams.discard()
        lower_order_df = _select_record_kind("gram", levels[-1:])
        if not levels[-1].n_rows:
            break
    for bloom_filter in bloom_filters:
        bloom_filter.words.destroy()
    return SuffixTree(
        _build_steps(words, levels, n_groups),
        n_groups,
        n_tokens,
        words.n_rows,
        settings.max_depth,
    )


def _root_mass(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + ROOT_PSEUDOCOUNT * (n_distinct + 1)


def _root_gain(counts: np.ndarray) -> np.ndarray:
    return np.log10(counts / ROOT_PSEUDOCOUNT + 1)


@dataclass(frozen=True)
class _DivergenceTest:
    """Divergence test for contexts of one length.

    Each context or suffix contributes at most one n-gram per vocabulary word to its group, which bounds skew.
    """

    codebook: Codebook
    n_groups: int
    discount: float
    cost_per_follower: float

    def followers(
        self,
        ngrams_df: DataFrame,
        lower_order_df: DataFrame,
        depth: int,
        only_passed: bool,
    ) -> DataFrame:
        """Join n-gram counts to their suffixes and then their contexts in ``lower_order_df``, and test each context.

        Args:
            only_passed: Drop contexts that fail the test. Use when no longer context can depend on them.
        """
        suffixes_df, contexts_df = (
            lower_order_df.select("group", "key", name) for name in ("own", "count")
        )
        schema = f"{GRAM_BUNDLE_SCHEMA}, inherited binary"
        suffix_probs_df = meet(
            ngrams_df,
            suffixes_df,
            lambda left, right: self._inherit(left, right, depth),
            schema,
        )
        return meet(
            suffix_probs_df,
            contexts_df,
            lambda left, right: self._judge(left, right, depth, only_passed),
            _LEVEL_SCHEMA,
        )

    def _inherit(self, bundles: pa.Table, suffixes: pa.Table, depth: int) -> pa.Table:
        ngrams = self.codebook.decode(bundles).reshape(-1, depth + 1)
        counts = unpack_values(bundles["counts"])
        suffix_probs = unpack_values(suffixes["own"], float)[
            locate(suffixes, keys_of(ngrams[:, 1:]))
        ]
        return self.codebook.bundle(
            ngrams,
            keys_of(ngrams[:, :-1]),
            self.n_groups,
            counts=counts,
            inherited=suffix_probs,
        )

    def _judge(
        self, bundles: pa.Table, lower_order: pa.Table, depth: int, only_passed: bool
    ) -> pa.Table:
        """Run the divergence test on each context and return the level's records.

        ``backoff`` rescales the suffix's probabilities for all other tokens to the node's remaining mass. A node's
        step applies this weight; a successor's step cancels it and substitutes the successor's own probability.
        """
        ngrams = self.codebook.decode(bundles).reshape(-1, depth + 1)
        contexts, order = sort_hashes(keys_of(ngrams[:, :-1]))
        ngrams = ngrams.take(order, axis=0)
        counts = unpack_values(bundles["counts"])[order]
        suffix_probs = unpack_values(bundles["inherited"], float)[order]
        node_starts = run_starts(contexts)
        node_indices = list_parent_indices(np.append(node_starts, len(ngrams)))
        sum_by_node = partial(np.add.reduceat, indices=node_starts)

        context_counts = unpack_values(lower_order["count"])[
            locate(lower_order, contexts[node_starts])
        ]
        probs = (counts - self.discount) / context_counts[node_indices]
        remaining_mass = 1 - sum_by_node(probs)
        backoff = remaining_mass / (1 - sum_by_node(suffix_probs))
        divergence = sum_by_node(
            probs * np.log(probs / suffix_probs)
        ) + remaining_mass * np.log(backoff)
        passed = context_counts * divergence > self.cost_per_follower * np.diff(
            node_starts, append=len(ngrams)
        )

        keys = extend_key(contexts, ngrams[:, -1])
        steps = {
            "key": np.append(keys, contexts[node_starts]),
            "count": np.append(counts, context_counts),
            "gain": np.log10(
                np.append(probs / suffix_probs / backoff[node_indices], backoff)
            ),
            "depth": np.repeat(np.int8([0, 1]), [len(keys), len(node_starts)]),
            "context": np.append(contexts, contexts[node_starts]),
        }
        keep_mask = np.append(passed[node_indices], passed)
        empty_slice = slice(0)
        tables = (
            self._part(
                "gram",
                {"key": keys, "count": counts, "own": probs},
                empty_slice if only_passed else slice(None),
            ),
            self._part("step", steps, np.flatnonzero(keep_mask)),
            self._part(
                "need",
                {"key": subgram_keys(ngrams[node_starts[passed], :-1])},
                slice(None),
            ),
            self._part(
                "spare",
                steps,
                empty_slice if only_passed else np.flatnonzero(~keep_mask),
                by="context",
            ),
        )
        return pa.concat_tables(tables, promote_options="default")

    def _part(
        self,
        kind: str,
        records: Records,
        selection: np.ndarray | slice,
        by: str = "key",
    ) -> pa.Table:
        records = {name: records[name][selection] for name in _FIELDS_BY_KIND[kind]}
        groups, *columns = (
            column.combine_chunks()
            for column in bundle(records[by], self.n_groups, records).columns
        )
        return pa.table(
            {
                "group": groups,
                kind: pa.StructArray.from_arrays(columns, _FIELDS_BY_KIND[kind]),
            }
        )


def _select_record_kind(kind: str, levels: list[StoredTable]) -> DataFrame:
    levels_df = reduce(DataFrame.union, (level.table for level in levels))
    return levels_df.filter(F.col(kind).isNotNull()).select(
        F.col("group").alias("group"), f"{kind}.*"
    )


def _build_steps(
    words: StoredTable, levels: list[StoredTable], n_groups: int
) -> DataFrame:
    """Build the step table from the words, the contexts that passed, and the subcontexts needed to reach them.

    Discards the input tables.
    """

    def unpack_steps(steps: pa.Table) -> Records:
        return {
            name: unpack_values(steps[name], dtype)
            for name, dtype in zip(
                _STEP_RECORD_FIELDS, (np.int64, np.int64, float, np.int8)
            )
        }

    def filter_required_steps(
        candidates: pa.Table, required_contexts: pa.Table
    ) -> pa.Table:
        is_required = (
            locate(required_contexts, unpack_values(candidates["context"])) >= 0
        )
        steps = {
            name: values[is_required]
            for name, values in unpack_steps(candidates).items()
        }
        return bundle(steps["key"], n_groups, steps)

    def merge_steps(root_bundles: pa.Table, non_root_bundles: pa.Table) -> pa.Table:
        steps = unpack_steps(non_root_bundles)
        word_counts = unpack_values(root_bundles["count"])
        keys, order = sort_hashes(
            np.append(unpack_values(root_bundles["key"]), steps["key"])
        )
        key_starts = run_starts(keys)
        n_words = len(word_counts)
        count = np.maximum.reduceat(
            np.append(word_counts, steps["count"])[order], key_starts
        )
        known = np.add.reduceat(order < n_words, key_starts)
        depth, gain = (
            np.add.reduceat(np.pad(steps[name], (n_words, 0))[order], key_starts)
            for name in ("depth", "gain")
        )
        bundle_order = np.argsort(4 * count + 2 * known + depth)
        keys = keys[key_starts[bundle_order]]
        offsets = find_bundle_offsets(
            count[bundle_order], known[bundle_order], depth[bundle_order]
        )
        first_indices = bundle_order[offsets[:-1]]
        groups = assign_groups(keys[offsets[:-1]], n_groups)
        shared_cols = {
            "group": groups,
            "count": count[first_indices],
            "known": known[first_indices],
            "depth": depth[first_indices],
        }
        return pa.table(
            {
                **shared_cols,
                "key": pack(keys, offsets),
                "gain": pack(gain[bundle_order], offsets),
            }
        )

    candidates_df = _select_record_kind("spare", levels)
    required_df = _select_record_kind("need", levels)
    required_steps = store_and_release(
        meet(
            candidates_df,
            required_df,
            filter_required_steps,
            bundle_schema(*_STEP_RECORD_FIELDS),
        )
    )
    non_root_df = _select_record_kind("step", levels).union(required_steps.table)
    tree = store_and_release(
        meet(
            bundle_by_key(words.table, n_groups), non_root_df, merge_steps, _TREE_SCHEMA
        )
    )
    for intermediate in words, required_steps, *levels:
        intermediate.discard()
    return tree.table


def _is_below_root() -> Column:
    return (F.col("known") == 0) | (F.col("depth") > 0)


def _get_step_contributions(bundles: pa.Table | pa.RecordBatch) -> Records:
    """Return the :data:`STEP_FIELDS` values for each step in the given tree bundles."""
    known = repeat_per_key(bundles, "known")
    gains = unpack_values(bundles["gain"], float)
    root_gains = _root_gain(known * repeat_per_key(bundles, "count"))
    return dict(
        zip(STEP_FIELDS, (known, repeat_per_key(bundles, "depth"), root_gains, gains))
    )


def _sum_by_text(serial_ids: np.ndarray, contributions: Records) -> Records:
    text_indices, distinct_ids = factorize(serial_ids)
    sums = {
        name: np.bincount(text_indices, values).astype(float)
        for name, values in contributions.items()
    }
    return {"serial": distinct_ids.to_numpy(), **sums}


def _build_key_index(keys: np.ndarray, *columns: np.ndarray) -> tuple:
    """Return a hash index of the keys and the columns in index order, each with a trailing 0 for missing keys."""
    keys, order = sort_hashes(keys)
    return HashIndex(keys), *(np.pad(column[order], (0, 1)) for column in columns)
