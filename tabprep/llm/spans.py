"""Find and replace text spans by offset, using only built-in Spark functions.

Offsets are zero-based code point positions, and end offsets are exclusive. The text is never rescanned per span, so
long texts with many matches remain cheap to process.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.llm.columns import bind

SCAN_BLOCK = 128
UTF32_MARK = b"\x00\x00\xfe\xff"

SubstringFn = Callable[[Column, Column], Column]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the aggregate of the preceding blocks.
    """

    def scan(items: Column, seed: Column) -> Column:
        return F.aggregate(
            items,
            F.array(seed),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        seeds = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                seeds,
                lambda block, seed: F.slice(scan(block, seed), 2, SCAN_BLOCK),
            )
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(SCAN_BLOCK))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, SCAN_BLOCK)
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``value``.

    The pattern must not match the empty string.
    """

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            match.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches, prefix_scan(segment_lengths, operator.add), build_span
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_random_access(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a ``substring(start, end)`` function whose cost depends only on the substring length."""

    def apply_body(utf32: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(UTF32_MARK), F.substr(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        return body(substring)

    return bind(F.encode(text, "UTF-32"), apply_body)


def replace_all(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, which must be sorted by start. Overlapping spans are merged and use the first's replacement."""

    def rebuild_text(substring: SubstringFn, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            return F.when(
                span.start >= max_ends[index],
                F.concat(substring(max_ends[index], span.start), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            substring(F.element_at(max_ends, -1), F.length(text)),
        )

    prev_max_ends = F.array_prepend(prefix_scan(spans.end, F.greatest), 0)
    replaced = with_random_access(
        text,
        lambda substring: bind(
            prev_max_ends, lambda max_ends: rebuild_text(substring, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
