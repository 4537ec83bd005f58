"""Judge texts by a table of thresholds on their length, symbol, stop-word and line ratios.

The table compiles to a projection of built-in functions: no Python runs on the executors and nothing is
shuffled. The measures follow those of Rae et al. (2021).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.columns import sanitize_text, append_columns
from staywise.operators.execution import let, unique_column_name


class QualityRule(NamedTuple):
    """A text passes if its measure lies within the bounds, both included. An absent bound is open."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each ratio's numerator and denominator.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

BASE_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeat_word_ratio", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", 3, 12),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("stop_word_ratio", at_least=0.02),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    a and as be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el las los no para por se su una y
""".split()

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"


def with_quality_verdict(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS``, the ``RATIOS``, ``failed_rules`` (their measures, in order) and ``kept``.

    ``word_chars`` counts code points, and a line is a part between line feeds that has a word.
    ``n_dup_lines`` counts lines equal to an earlier one, and ``n_repeat_words`` the words inside any three
    consecutive words that occur twice or more. Stop words count in lower case or with a capital; give your own
    for other languages.

    A null, empty or blank text has 0 for every count and ratio, and a long one is measured whole. Each row, repeated
    or not, gives one row. Other columns pass through, nulls included, unless an output takes their name.
    """
    if unknown := sorted(
        {rule.measure for rule in rules} - {*COUNT_COLUMNS, *RATIO_COLUMNS}
    ):
        raise ValueError(f"Rules name unknown measures: {unknown}")
    name = unique_column_name(documents, "_counts")

    def failed_rules(counts: Column) -> Column:
        measures = _build_metric_columns(counts)
        verdicts = [
            F.when(_violates_rule(measures[rule.measure], rule), rule.measure)
            for rule in rules
        ]
        return F.array_compact(F.array(*verdicts).cast("array<string>"))

    # The verdict names the counts only once, so a filter on it that is pushed down counts only once.
    failed = let(F.col(name), failed_rules)
    columns = {
        **_build_metric_columns(F.col(name)),
        "failed_rules": failed,
        "kept": F.size(failed) == 0,
    }
    return append_columns(
        documents.withColumn(name, _counts(sanitize_text(), stop_words)), columns
    ).drop(name)


def _build_metric_columns(counts: Column) -> dict[str, Column]:
    ratios = {
        ratio: counts[part] / F.greatest(counts[whole], F.lit(1))
        for ratio, (part, whole) in RATIO_COLUMNS.items()
    }
    return {count: counts[count].cast("long") for count in COUNT_COLUMNS} | ratios


def _violates_rule(value: Column, rule: QualityRule) -> Column:
    """True outside the bounds. A comparison with an absent bound is null, which never makes it true."""
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _counts(text: Column, stop_words: Iterable[str]) -> Column:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )

    def count(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
            F.size(F.filter(words, lambda word: word.isin(spellings))).alias(
                "n_stop_words"
            ),
            F.when(F.size(words) > 3, _count_repeated_words(words))
            .otherwise(0)
            .alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))).alias(
                "n_bullet_lines"
            ),
            F.size(F.filter(lines, lambda line: line.rlike(_ELLIPSIS_PATTERN))).alias(
                "n_ellipsis_lines"
            ),
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: count(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows of three words together, so a text of n words takes O(n log n)."""

    def window(start: Column) -> Column:
        joined = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(joined.alias("words"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            return own["words"].isin(
                F.get(windows, place - 1)["words"], F.get(windows, place + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, place: F.least(start - F.get(starts, place - 1), F.lit(3)),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    in_order = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    )
    return let(let(in_order, repeated_starts), covered)
