"""Threshold-based quality rules, compiled into a single projection of built-in expressions.

Each rule bounds a text count or the ratio of two counts. The text is split into words and lines
once for all counts. The query plan has no shuffles or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from millrace.functions.text import quoted
from millrace.llm.common.frames import let
from millrace.llm.common.texts import WORD_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^[ \t]*[-*•‣◦] "
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)[ \t\r]*\z"
WINDOW_WORDS = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this have from are
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les un du une que est pour qui dans par au il pas sur
    el en y los se del las por con no una su para es al lo
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Requires `count`, divided by `per` if given, to lie within inclusive bounds.

    Texts with fewer than `from_words` words always pass, as they are too short for the ratio to be
    meaningful.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if unknown_columns := {self.count, self.per or self.count} - set(COUNT_COLUMNS):
            raise ValueError(
                f"rule {self.name} uses {sorted(unknown_columns)}; the counts are {COUNT_COLUMNS}"
            )
        if self.at_least is None and self.at_most is None:
            raise ValueError(f"rule {self.name} has no bound")

    def _excess_over(self, bound: float) -> Column:
        # Cross-multiply to compare integers, so a ratio exactly at its bound passes and 0 / 0 is safe.
        bound_fraction = Fraction(bound).limit_denominator(10**6)
        divisor = col(self.per) if self.per else 1
        return (
            col(self.count) * bound_fraction.denominator
            - divisor * bound_fraction.numerator
        )

    def is_broken(self) -> Column:
        too_low = (
            lit(False)
            if self.at_least is None
            else self._excess_over(self.at_least) < 0
        )
        too_high = (
            lit(False) if self.at_most is None else self._excess_over(self.at_most) > 0
        )
        return (col("n_words") >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_passages", "n_repeat_words", "n_words", at_most=0.2),
)

PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=2, at_most=12),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, from_words=50),
)


def _word_ngrams(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the start positions of repeated n-grams in ascending order.

    The n-grams are sorted first so that duplicates are adjacent.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)["words"]
            next_ngram = get(sorted_ngrams, i + 1)["words"]
            return (entry["words"] == prev_ngram) | (entry["words"] == next_ngram)

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    indexed_ngrams = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
    )
    return sort_array(let(sort_array(indexed_ngrams), find_duplicate_starts))


def _count_covered_words(starts: Column) -> Column:
    gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
    return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS)))


def _count_repeated_words(words: Column) -> Column:
    def count_from_ngrams(ngrams: Column) -> Column:
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(_repeated_ngram_starts(ngrams), _count_covered_words)
        )

    return when(size(words) <= WINDOW_WORDS, 0).otherwise(
        let(_word_ngrams(words), count_from_ngrams)
    )


def _text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, a `failed_rules` array of rule names, and a `kept` flag.

    - `word_chars` counts the code points in words, and `n_symbols` the matches of `SYMBOL_PATTERN`.
    - `n_repeat_words` counts the words covered by any 5-gram that occurs more than once in the text.
    - `n_stop_words` counts the words in `stop_words`, either as listed or capitalised.
    - Only lines containing a word are counted; `n_dup_lines` counts duplicates of an earlier line.

    Each row is evaluated independently on its full text, so duplicate rows get identical results
    and other columns have no effect. Null text is treated as empty, so all its counts are 0.
    """
    added_columns = {*COUNT_COLUMNS, "failed_rules", "kept"}
    passthrough_columns = [
        col(quoted(name)) for name in docs.columns if name.lower() not in added_columns
    ]
    text = coalesce(col(text_column), lit(""))
    # Use a generator so the counts are computed once, even if Spark pushes down a filter on `kept`.
    counts_df = docs.select(
        *passthrough_columns, inline(array(_text_counts(text, stop_words)))
    )
    violations = [when(rule.is_broken(), rule.name) for rule in rules]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    return counts_df.withColumns(
        {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )
