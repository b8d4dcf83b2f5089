"""Rule-based quality filtering: a table of thresholds compiled into one Spark projection.

Uses only built-in functions, reads each text once and requires no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    words_of,
)
from tillmark.llm.stop_words import STOP_WORDS

REPEAT_WINDOW = 8

# Maps each ratio name to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "echo_word_ratio": ("n_echo_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Inclusive `low` and `high` bounds on a count or ratio. None means unbounded."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


DEFAULT_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_passages", "repeat_word_ratio", high=0.3),
    Rule("odd_word_length", "mean_word_length", low=2.5, high=12),
    Rule("many_symbols", "symbol_ratio", high=0.2),
    Rule("few_stop_words", "stop_word_ratio", low=0.02),
    Rule("shouting", "capital_ratio", high=0.5),
    Rule("stuttering", "echo_word_ratio", high=0.3),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
    Rule("mostly_bullets", "bullet_line_ratio", high=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts and `RATIOS`, the names of its `failed_rules`, and a `kept` flag.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    `n_dup_lines` counts duplicates of an earlier line, `n_echo_words` counts words equal to the
    previous word, and `n_repeat_words` counts words covered by an 8-gram that repeats in the text.

    Null text is treated as empty, so its counts are 0. A ratio with a zero denominator is also 0.
    Long texts are not truncated and take O(n log n) time. Results depend only on the text, so
    duplicate rows and nulls in other columns do not affect them.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = F.struct(words_of(text).alias("words"), lines.alias("lines"))
    counts = let(
        tokenized,
        lambda parts: _text_counts(text, parts["words"], parts["lines"], stop_words),
    )
    ratios = {
        name: F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
        for name, (numerator, denominator) in RATIOS.items()
    }
    rule_results = [
        _failed_rule_name(rule, ratios.get(rule.measure, F.col(rule.measure)))
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*rule_results).cast("array<string>"))
    output_columns = {
        **ratios,
        "failed_rules": failed_rules,
        "kept": F.size(failed_rules) == 0,
    }
    return with_struct_fields(docs, counts).withColumns(output_columns)


def _failed_rule_name(rule: Rule, value: Column) -> Column:
    """Return the rule's name if `value` is out of bounds, otherwise null."""
    return F.when((value < F.lit(rule.low)) | (value > F.lit(rule.high)), rule.name)


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    # Enumerating the common case variants is much cheaper than lowercasing every word.
    stop_word_forms = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(sorted(stop_word_forms)))
        ),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, _has_bullet)),
        "n_ellipsis_lines": F.size(F.filter(lines, _has_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _has_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 1).isin("-", "*", "•", "·", "‣")


def _has_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line)
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    def count_from_windows(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda window, i: F.struct(window.alias("w"), i.alias("at"))
        )
        n_repeated = let(
            let(F.sort_array(indexed), _repeated_starts), _count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_repeated
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    windows = F.transform(
        starts, lambda pos: F.concat_ws(" ", F.slice(words, pos, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(windows, count_from_windows)
    ).otherwise(0)


def _repeated_starts(ordered: Column) -> Column:
    """Given sorted windows, return the start positions of all duplicates in ascending order."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["w"].isin(F.get(ordered, i - 1)["w"], F.get(ordered, i + 1)["w"])

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, counting overlaps once."""
    width = F.lit(REPEAT_WINDOW)
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
