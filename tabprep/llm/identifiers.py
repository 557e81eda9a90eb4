"""Where a text mentions something that may be an identifier, and the words around it. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.llm.columns import bind
from tabprep.llm.spans import SubstringFn, find_all, prefix_scan, with_random_access

# A run of identifier characters with a digit or "@", perhaps after an area code and before more groups of digits.
CANDIDATE_REGEX = (
    r"(?<![\w./+@-])(?:\([0-9]{2,4}\) ?)?(?=[A-Za-z_./+-]*+[0-9@])[\w./+@-]*[A-Za-z0-9]"
    r"(?:(?<=[0-9]) [0-9]{2,4}+(?![.-]?\w))*+"
)
MIN_CANDIDATE_CHARS = 6
CONTEXT_CHARS = 64
# Contexts are made of words, numbers and single marks. White space and quotes carry no meaning in them.
CONTEXT_TOKEN_REGEX = r"""\p{L}+|[0-9]+|[^\s"']"""
TOKENS_BEFORE = (1, 2, 3)
TOKENS_AFTER = (1, 2)
PLACEHOLDER = "{}"
# A quoted value may hold escaped and doubled quotes. A quote right before a letter or digit closes nothing.
QUOTES = ('"{3}', "'{3}", '"', "'", "`")
QUOTED_STRING_REGEX = "|".join(
    rf"{mark}(?s:\\.|{mark}{mark}|(?!{mark}).)*+{mark}(?![\p{{L}}0-9])"
    for mark in QUOTES
)


@dataclass(frozen=True)
class SeedRule:
    """A format that proves an identifier without any context.

    Attributes:
        kind: What its matches are.
        pattern: A Java regular expression. The built-in ones never backtrack far, and so take linear time.
        needs: A text that every match contains, or empty if every match contains a digit. It saves most scans.
        is_valid: A further test. A match that fails it is dropped, and nothing inside it is tried again.
    """

    kind: str
    pattern: str
    needs: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# The formats of personal data, and after them that of cloud access keys.
PERSONAL_RULES = (
    SeedRule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    SeedRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_valid=_has_valid_octets),
    SeedRule("card", r"[0-9](?:[ -]?[0-9])++", is_valid=_is_card_number),
    SeedRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", needs="+", is_valid=_is_phone_number),
)
SEED_RULES = (
    *PERSONAL_RULES,
    SeedRule("secret", r"\bAKIA[0-9A-Z]{16}\b", needs="AKIA"),
)


def extract_mentions(
    text: Column, rules: Sequence[SeedRule], trusted: Mapping[str, str]
) -> Column:
    """The matches of the rules, the values after trusted patterns, and the candidates. Null if there are none.

    A value that lies within a match is left out, and so is a candidate that begins in one.

    Each has ``start``, ``end``, ``value`` and ``patterns``, the contexts that it fills the slot of. ``rule`` is the
    position of the rule that matched, one past the last for a value, and two past it for a candidate. ``kind`` is
    that of the rule or pattern. A candidate has one if it has the format of some rule: a card number right after
    another number, for instance. ``nested`` marks a candidate that lies within a value.
    """
    assigned = len(rules)

    def find(has_digit: Column) -> Column:
        guards = [
            F.contains(text, F.lit(rule.needs)) if rule.needs else has_digit
            for rule in rules
        ]
        guards.append(has_digit | F.contains(text, F.lit("@")))
        searches = [
            *(
                _find_rule_matches(text, rule, position)
                for position, rule in enumerate(rules)
            ),
            _find_candidates(text, rules),
        ]
        values = [
            _find_values_after_prefix(text, lead, assigned, kind)
            for kind, lead in _build_prefix_regexes(trusted).items()
        ]
        found = F.sort_array(
            F.flatten(F.array_compact(F.array(*map(F.when, guards, searches), *values)))
        )
        return bind(found, lambda spans: F.when(F.size(spans) > 0, describe(spans)))

    def describe(spans: Column) -> Column:
        def reach(counts: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    spans, lambda s: F.when(counts(s.rule), s.end).otherwise(0)
                ),
                F.greatest,
            )

        def mark(s: Column, assigned_to: Column) -> Column:
            return s.withField("nested", (s.rule > assigned) & (s.end <= assigned_to))

        def keep(s: Column, matched_to: Column) -> Column:
            reaches_out = (s.rule == assigned) & (s.end > matched_to)
            return F.when(
                (s.rule < assigned) | (s.start >= matched_to) | reaches_out, s
            )

        marked = F.zip_with(spans, reach(lambda rule: rule == assigned), mark)
        own = F.zip_with(marked, reach(lambda rule: rule < assigned), keep)
        return with_random_access(
            text,
            lambda cut: F.transform(
                F.array_compact(own),
                lambda s: s.withField("patterns", _extract_contexts(cut, s)),
            ),
        )

    return bind(text.rlike("[0-9]"), find)


def _build_mention(span: Column, rule: int, kind: Column) -> Column:
    fields = {
        "start": span.start,
        "rule": F.lit(rule),
        "end": span.end,
        "kind": kind,
        "value": span.value,
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _find_rule_matches(text: Column, rule: SeedRule, position: int) -> Column:
    valid = F.filter(
        find_all(text, rule.pattern), lambda span: rule.is_valid(span.value)
    )
    return F.transform(
        valid, lambda span: _build_mention(span, position, F.lit(rule.kind))
    )


def _build_prefix_regexes(trusted: Mapping[str, str]) -> dict[str, str]:
    """For each kind, a regular expression for its patterns that end in the slot, up to where the value begins."""

    def literal(chars: str) -> str:
        return "".join(rf"\x{{{ord(char):x}}}" for char in chars)

    def token(chars: str) -> str:
        if chars == "0":
            return "(?<![0-9])[0-9]++"
        return (
            rf"(?<!\p{{L}}){literal(chars)}(?!\p{{L}})"
            if chars.isalpha()
            else literal(chars)
        )

    def lead(contexts: list[list[str]]) -> str:
        initials = "".join(
            sorted(
                {"0-9" if first == "0" else literal(first[0]) for first, *_ in contexts}
            )
        )
        spelled = "|".join(
            r"""[\h"']*+""".join(map(token, tokens)) for tokens in contexts
        )
        # The initials only save time. The rest of a longer sign, such as "=>" or ":=", is not part of the value.
        return (
            rf"""(?iu:(?=[{initials}])(?:{spelled}))(?:[=>]{{1,2}}(?=[\h"']))?+\h*+"""
        )

    by_kind = {}
    for pattern, kind in trusted.items():
        if pattern.endswith(f" {PLACEHOLDER}"):
            by_kind.setdefault(kind, []).append(pattern.split()[:-1])
    return {kind: lead(contexts) for kind, contexts in by_kind.items()}


def _find_values_after_prefix(
    text: Column, lead: str, position: int, kind: str
) -> Column:
    """What stands in quotes after a lead, or else all up to white space but for a last comma or semicolon.

    An unquoted value that runs into another lead takes in that one's value too.
    """

    def unwrap(match: Column) -> Column:
        written = F.regexp_replace(match.value, rf"\A{lead}", "")
        margin = F.length(
            F.regexp_extract(
                written,
                rf"(?s)\A(?=(?:{QUOTED_STRING_REGEX})\z)({'|'.join(QUOTES)}).*\1\z",
                1,
            )
        )
        start = match.end - F.length(written) + margin
        end = match.end - margin
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            written.substr(margin + 1, end - start).alias("value"),
        )

    unquoted = rf"(?:{lead}(?:{QUOTED_STRING_REGEX}|(?=\S))|(?![,;](?!\S))\S)++"
    values = F.transform(
        find_all(text, f"{lead}(?:{QUOTED_STRING_REGEX}|{unquoted})"), unwrap
    )
    filled = F.filter(values, lambda span: span.end > span.start)
    return F.transform(filled, lambda span: _build_mention(span, position, F.lit(kind)))


def _find_candidates(text: Column, rules: Sequence[SeedRule]) -> Column:
    def format_of(value: Column) -> Column:
        kinds = (
            F.when(value.rlike(f"^(?:{r.pattern})$"), F.when(r.is_valid(value), r.kind))
            for r in rules
        )
        return F.coalesce(*kinds, F.lit(None).cast("string"))

    long_enough = F.filter(
        find_all(text, CANDIDATE_REGEX),
        lambda span: span.end - span.start >= MIN_CANDIDATE_CHARS,
    )
    return F.transform(
        long_enough,
        lambda span: _build_mention(span, len(rules) + 1, format_of(span.value)),
    )


def _extract_contexts(cut: SubstringFn, span: Column) -> Column:
    """Patterns such as ``"phone : {}"`` and ``"{} ext"``: in lower case, within the line, and with a word."""

    def tokens(stretch: Column, line: int) -> Column:
        plain = F.regexp_replace(
            F.lower(F.substring_index(stretch, "\n", line)), "[0-9]+", "0"
        )
        return F.regexp_extract_all(plain, F.lit(CONTEXT_TOKEN_REGEX), 0)

    def patterns(sides: Column) -> Column:
        before = (
            F.concat_ws(" ", F.slice(sides[0], -n, n), F.lit(PLACEHOLDER))
            for n in TOKENS_BEFORE
        )
        after = (
            F.concat_ws(" ", F.lit(PLACEHOLDER), F.slice(sides[1], 1, n))
            for n in TOKENS_AFTER
        )
        return F.array_distinct(
            F.filter(F.array(*before, *after), lambda pattern: pattern.rlike(r"\p{L}"))
        )

    left = cut(F.greatest(span.start - CONTEXT_CHARS, F.lit(0)), span.start)
    return bind(
        F.array(tokens(left, -1), tokens(cut(span.end, span.end + CONTEXT_CHARS), 1)),
        patterns,
    )
