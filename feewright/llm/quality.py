"""Heuristic quality rules (based on Rae et al., 2021), compiled from a threshold table into one Spark projection.

Requires no UDFs or shuffles. Counts are exact: repeated word n-grams are found by sorting them within each document
rather than by hashing.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.llm.columns import WORD_PATTERN, let, sanitize_text, split_words


class QualityRule(NamedTuple):
    """Requires `count`, divided by `per` if set, to be within [low, high]. `count` and `per` are keys of COUNTS."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 3-word windows that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_stop_words": "words that are stop words, in lower case or capitalised",
    "n_capitals": "upper-case letters",
}

RULES = (
    QualityRule("length", "n_words", low=50),
    QualityRule("repeated_words", "n_repeat_words", "n_words", high=0.5),
    QualityRule("word_length", "word_chars", "n_words", low=3, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("stop_words", "n_stop_words", "n_words", low=0.05),
    QualityRule("capitals", "n_capitals", "word_chars", high=0.4),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it was for on as be with by this are at from or an have not but
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par sur pas au avec ce il
    de la que el en y los del se las por un para con no una su al es lo como más
    """.split())

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
_WINDOW_WORDS = 3


def quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, COUNTS, `failed_rules` and `kept` (no rule failed) for every row, including duplicates.

    Null or empty text has all-zero counts. Ratios with a zero denominator pass, so it fails only the length rule.
    """
    return docs.select(
        id_column, assess_quality(text_column, rules, stop_words).alias("_q")
    ).select(id_column, "_q.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule."""
    return docs.filter(assess_quality(text_column, rules, stop_words)["kept"])


def assess_quality(
    text: str | Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct column with the COUNTS fields, `failed_rules` and `kept`."""
    if (
        unknown := {
            name for rule in rules for name in (rule.count, rule.per or rule.count)
        }
        - COUNTS.keys()
    ):
        raise ValueError(f"no such counts: {sorted(unknown)}")

    def apply_rules(counts: Column) -> Column:
        failed = F.array(
            *(F.when(_fails_rule(rule, counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed = F.array_compact(failed)
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return let(
        let(
            sanitize_text(text),
            lambda sanitized: _compute_counts(sanitized, stop_words),
        ),
        apply_rules,
    )


def _fails_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        F.try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < F.lit(rule.low)) | (value > F.lit(rule.high))


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    The n-grams are suffixed with their positions, then sorted so that duplicates are adjacent.
    """
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    indexed_ngrams = F.transform(
        start_words,
        lambda word, i: F.concat_ws(
            " ",
            word,
            *(words[i + k] for k in range(1, _WINDOW_WORDS)),
            i.cast("string"),
        ),
    )

    def get_positions(entry: Column) -> Column:
        start = F.substring_index(entry, " ", -1).cast("int")
        return F.sequence(start, start + (_WINDOW_WORDS - 1))

    def find_duplicates(entries: Column) -> Column:
        return let(
            F.transform(
                entries, lambda entry: F.substring_index(entry, " ", _WINDOW_WORDS)
            ),
            lambda ngrams: F.filter(
                entries,
                lambda _, i: (ngrams[i] == F.get(ngrams, i - 1))
                | (ngrams[i] == F.get(ngrams, i + 1)),
            ),
        )

    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    let(F.sort_array(indexed_ngrams), find_duplicates), get_positions
                )
            )
        )
    )
