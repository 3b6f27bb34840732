"""Text statistics for quality filters, computed as a single expression of Spark built-in functions.

A word is a sequence of characters other than space and U+0009 to U+000D. Lines are delimited by line feeds and
count only if they contain a word. Characters are Unicode code points.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.functions.barriers import let

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au avec dans de des du en est et il la le les par pas pour que qui sur un une",
}

# Maps each ratio name to its (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

MEASURES = ("n_words", *RATIOS)

REPEAT_WINDOW = 3

# Scanning this many hashes for a window costs about as much as building its string and sorting it.
MAX_SEARCHED_HASHES = 64

_SPACE = r"\x20\x09-\x0D"
_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"\A\s*[-*•‣◦]\s"
_ELLIPSIS = r"(?:\.\.\.|…)\s*+\z"
_LETTERLESS_WORD = r" [^ \p{L}]++(?= )"


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{_SPACE}]+"), "")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts and ``RATIOS`` for the full text. All fields are 0 for null or blank text.

    The counts are ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (any of ``#*$%&|<>``);
    ``n_exclamations``; ``n_capitals``; ``n_stop_words``; ``n_letterless_words``; ``n_repeat_words`` (words in a
    three-word window that occurs more than once); ``n_lines``; ``n_dup_lines`` (duplicates of an earlier line);
    ``n_bullet_lines``; and ``n_ellipsis_lines``. Runs in O(n log n) time in the number of words.
    """
    non_null_text = coalesce(text, lit(""))
    non_blank_lines = F.filter(
        split(non_null_text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
    )
    counts = let(
        split_words(non_null_text),
        lambda words: let(
            non_blank_lines, lambda lines: _compute_counts(non_null_text, words, lines)
        ),
    )
    return let(counts, _with_ratios)


def find_candidate_repeat_windows(words: Column) -> Column:
    """Return the start positions of all repeated ``REPEAT_WINDOW``-word windows, possibly with false positives.

    Spark sorts numbers several times faster than window strings, so candidates are the windows with a duplicate
    hash. If more than ``MAX_SEARCHED_HASHES`` hashes are duplicated, every window is a candidate.
    """
    n_windows = greatest(array_size(words) - REPEAT_WINDOW + 1, lit(0))
    starts = F.slice(sequence(lit(0), n_windows), 1, n_windows)

    def hash_window(word: Column, start: Column) -> Column:
        return xxhash64(
            word, *(get(words, start + offset) for offset in range(1, REPEAT_WINDOW))
        )

    def find_duplicates(sorted_hashes: Column) -> Column:
        return array_distinct(
            F.filter(sorted_hashes, lambda x, i: x == get(sorted_hashes, i + 1))
        )

    def filter_starts(duplicate_hashes: Column, hashes: Column) -> Column:
        return (
            when(array_size(duplicate_hashes) == 0, array())
            .when(array_size(duplicate_hashes) > MAX_SEARCHED_HASHES, starts)
            .otherwise(
                F.filter(
                    starts,
                    lambda start: array_contains(duplicate_hashes, hashes[start]),
                )
            )
        )

    def find_candidates(hashes: Column) -> Column:
        return let(
            let(sort_array(hashes), find_duplicates),
            lambda duplicates: filter_starts(duplicates, hashes),
        )

    return let(transform(words, hash_window), find_candidates)


def _compute_counts(text: Column, words: Column, lines: Column) -> Column:
    padded_text = concat(lit(" "), concat_ws(" ", words), lit(" "))
    return _struct_of_longs(
        {
            "n_words": array_size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": array_size(F.filter(words, _is_stop_word)),
            "n_letterless_words": regexp_count(padded_text, lit(_LETTERLESS_WORD)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": array_size(lines),
            "n_dup_lines": array_size(lines) - array_size(array_distinct(lines)),
            "n_bullet_lines": array_size(
                F.filter(lines, lambda line: line.rlike(_BULLET))
            ),
            "n_ellipsis_lines": array_size(F.filter(lines, _ends_in_ellipsis)),
        }
    )


def _is_stop_word(word: Column) -> Column:
    """Check for a stop word, ignoring case. Lowercasing never shortens a word, so it is skipped for long words."""
    stop_words = sorted(
        {
            stop_word
            for word_list in STOP_WORDS.values()
            for stop_word in word_list.split()
        }
    )
    return (length(word) <= max(map(len, stop_words))) & lower(word).isin(stop_words)


def _ends_in_ellipsis(line: Column) -> Column:
    """Check for a trailing ellipsis. The regex is tried at every character, so prefilter with a substring search."""
    return (line.contains("...") | line.contains("…")) & line.rlike(_ELLIPSIS)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows by sorting the candidates and comparing adjacent ones by text, not hash."""

    def build_window(start: Column) -> Column:
        window_text = array_join(
            array(*(words[start + offset] for offset in range(REPEAT_WINDOW))), " "
        )
        return struct(
            window_text.cast("binary").alias("spelling"), start.alias("start")
        )

    def filter_repeated(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (window.spelling == get(sorted_windows, i - 1).spelling)
            | (window.spelling == get(sorted_windows, i + 1).spelling),
        )

    repeats = let(
        sort_array(transform(find_candidate_repeat_windows(words), build_window)),
        filter_repeated,
    )
    positions = flatten(
        transform(repeats, lambda x: sequence(x.start, x.start + REPEAT_WINDOW - 1))
    )
    return array_size(array_distinct(positions))


def _with_ratios(counts: Column) -> Column:
    stats = counts
    for name, (numerator, denominator) in RATIOS.items():
        stats = stats.withField(
            name, counts[numerator] / greatest(counts[denominator], lit(1))
        )
    return stats


def _struct_of_longs(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))
