"""Rule-based quality filtering: a table of thresholds, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import TxnRiskError

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Common English, German, French and Spanish stop words, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is for that it was with on by as this be are at from have
    der die und in den von zu das sich mit des auf für nicht ist im dem ein eine als
    de la le et les des en un du que une pour est dans qui pas par sur au avec
    de la que el en y los se las del con un por no una su para es al lo
    """.split())

# Maps each ratio name to its (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or ratio. Base rule failures are also reported separately."""

    measure: str
    at_least: float = 0.0
    at_most: float = float("inf")
    base: bool = False


RULES = (
    Rule("n_words", at_least=50, base=True),
    Rule("repeat_word_ratio", at_most=0.5, base=True),
    Rule("mean_word_length", at_least=3, at_most=10),
    Rule("symbol_ratio", at_most=0.1),
    Rule("stop_word_ratio", at_least=0.02),
    Rule("dup_line_ratio", at_most=0.5),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. The n-grams are sorted so that duplicates are adjacent."""
    ngram_count = F.size(words) - (REPEAT_WINDOW - 1)
    shifted = [F.slice(words, shift + 1, ngram_count) for shift in range(REPEAT_WINDOW)]
    ngrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), ngram_count))

    def equal(left: Column, right: Column) -> Column:
        is_equal = F.lit(True)
        for shift in reversed(range(REPEAT_WINDOW)):
            is_equal &= left[str(shift)] == right[str(shift)]
        return is_equal

    def find_repeat_starts(ordered: Column) -> Column:
        duplicates = F.filter(
            ordered,
            lambda x, i: equal(x, F.get(ordered, i - 1))
            | equal(x, F.get(ordered, i + 1)),
        )
        return F.sort_array(duplicates[str(REPEAT_WINDOW)])

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        ngram_count > 1,
        _let(_let(F.sort_array(ngrams), find_repeat_starts), count_covered),
    ).otherwise(0)


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    line_ends = F.transform(
        lines, lambda line: F.right(F.btrim(line, F.lit(" \t\r")), F.lit(3))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(line_ends, lambda end: (end == "...") | end.endswith("…"))
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _failed_rules(rules: Sequence[Rule], measures: dict[str, Column]) -> Column:
    names = (
        F.when(
            ~measures[rule.measure].between(rule.at_least, rule.at_most), rule.measure
        )
        for rule in rules
    )
    return F.array_compact(F.array(*names).cast("array<string>"))


def compile_rules(
    text: Column,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Compile the rules into one struct expression with every field that `apply_quality_rules` computes for a text."""
    text = F.coalesce(text, F.lit(""))
    count_names = list(_counts(text, text, text, ()))
    if unknown := {rule.measure for rule in rules} - {*count_names, *RATIOS}:
        raise TxnRiskError(
            f"No rule can be set on {sorted(unknown)}. The measures are {[*count_names, *RATIOS]}."
        )

    def evaluate_rules(counts: Column) -> Column:
        measures = {name: counts[name] for name in count_names}
        for name, (numerator, denominator) in RATIOS.items():
            measures[name] = F.coalesce(
                F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
            )
        failed = _failed_rules(rules, measures)
        base_failed = (
            F.size(_failed_rules([rule for rule in rules if rule.base], measures)) > 0
        )
        return _struct(
            {
                **measures,
                "failed_rules": failed,
                "base_failed": base_failed,
                "kept": F.size(failed) == 0,
            }
        )

    tokenized = _struct(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    return _let(
        _let(
            tokenized,
            lambda x: _struct(_counts(text, x["words"], x["lines"], stop_words)),
        ),
        evaluate_rules,
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's doc_id, counts, `RATIOS`, `failed_rules`, `base_failed` and `kept` (true if no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored. A line is a duplicate if it matches an earlier
    line. A word counts as repeated if it is in any occurrence of a repeated word trigram, including the first.
    Null text is treated as empty, so all its counts and ratios are 0. Runtime is O(n log n) in the text length.
    Pass `stop_words` for languages other than English, German, French and Spanish.
    """
    return docs.select(
        "doc_id", F.inline(F.array(compile_rules(F.col("text"), rules, stop_words)))
    )
