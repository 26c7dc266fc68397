"""Heuristic quality rules: a table of thresholds compiled into one Spark projection.

The signals follow those of Rae et al., "Scaling Language Models" (2021). Only built-in functions
are used, and no shuffle is required.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger.llm.corpus import text_or_empty, split_words

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that for it was with on as be by this at are from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas avec",
    "es": "de la que el en y a los del se las por un para con no una su al es lo",
}

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A quality rule that requires ``count / per``, or the count alone, to be within bounds.

    ``count`` and ``per`` name fields of :func:`compute_text_stats`. A zero denominator or a null
    count passes. ``base`` rules apply to any kind of text and are also reported separately.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    base: bool = False

    def broken_by(self, stats: Column) -> Column:
        """Return whether a struct of text statistics violates the rule."""
        value = stats[self.count]
        if self.per:
            value = F.try_divide(value, stats[self.per])
        return F.coalesce(
            (value < F.lit(self.least)) | (value > F.lit(self.most)), F.lit(False)
        )


RULES = (
    Rule("too_short", "n_words", least=50, base=True),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5, base=True),
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_letters", "n_letters", per="word_chars", least=0.6),
    Rule("shouting", "n_capitals", per="n_letters", most=0.5),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.04),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules for each (doc_id, text) row.

    Returns doc_id, the ``COUNT_COLUMNS``, base_failed, kept and failed_rules.

    Rows are evaluated independently, so IDs may be null or duplicated. Null text has no words and
    fails as too short. If there is a ``lang`` column, documents in a language with no stop-word
    list pass the stop-word rule.
    """
    result = _evaluate_rules(docs, rules, stop_words).alias("verdict")
    return docs.select("doc_id", result).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return docs.filter(_evaluate_rules(docs, rules, stop_words)["kept"])


def compute_text_stats(
    text: Column, stop_words: Sequence[str], is_supported_language: Column
) -> Column:
    """Return a struct of the text statistics available to rules. Blank lines are ignored."""

    def build_stats(words: Column, lines: Column, residual_chars: Column) -> Column:
        word_chars = F.length(F.concat_ws("", words))
        non_letters = F.regexp_replace(residual_chars, r"[\p{L}\p{M}\x09-\x0D]+", "")
        matched_stop_words = F.filter(
            words, lambda word: word.isin(_expand_case_variants(stop_words))
        )
        stats = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_characters(non_letters, "#*$%&|<>"),
            "n_letters": word_chars - F.length(non_letters),
            "n_capitals": _count_characters(residual_chars, r"\p{Lu}"),
            "n_stop_words": F.when(is_supported_language, F.size(matched_stop_words)),
            "n_repeat_words": _count_repeated_words(words, 3),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Strip most characters in one cheap pass so the slower Unicode classes have less to scan.
    residual_chars = F.regexp_replace(text, r"[a-z\x20]+", "")
    parsed_text = F.struct(
        split_words(text).alias("words"),
        lines.alias("lines"),
        residual_chars.alias("unusual"),
    )
    return _let(
        parsed_text,
        lambda parsed: build_stats(parsed["words"], parsed["lines"], parsed["unusual"]),
    )


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule], stop_words: Mapping[str, str]
) -> Column:
    def build_result(stats: Column) -> Column:
        def get_failed_rules(selected_rules: Sequence[Rule]) -> Column:
            names = F.array(
                *(F.when(rule.broken_by(stats), rule.name) for rule in selected_rules)
            )
            return F.filter(names.cast("array<string>"), lambda name: name.isNotNull())

        return F.struct(
            *(stats[name].alias(name) for name in COUNT_COLUMNS),
            (F.size(get_failed_rules([rule for rule in rules if rule.base])) > 0).alias(
                "base_failed"
            ),
            (F.size(get_failed_rules(rules)) == 0).alias("kept"),
            get_failed_rules(rules).alias("failed_rules"),
        )

    is_supported_language = F.lit(True)
    if "lang" in docs.columns:
        is_supported_language = F.coalesce(
            F.col("lang").cast("string").isin(list(stop_words)), is_supported_language
        )
    return _let(
        compute_text_stats(
            text_or_empty(),
            " ".join(stop_words.values()).split(),
            is_supported_language,
        ),
        build_result,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    A plain alias could be inlined into a loop or a filter and recomputed.
    """
    return F.transform(F.array(value), func)[0]


def _expand_case_variants(words: Sequence[str]) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.upper())
        }
    )


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))


def _is_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once.

    Sorting makes equal n-grams adjacent. All n-grams are first sorted as longs that pack a 32-bit
    hash and a 32-bit position; only those that share a hash are then sorted and compared as text.
    """
    position_mask = F.lit(0xFFFFFFFF)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(width)]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("at")
        )

    packed_keys = F.transform(F.sequence(F.lit(0), F.size(words) - width), encode_ngram)
    candidates = F.array_distinct(
        _filter_duplicates_by_key(
            packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
        )
    )
    repeated_ngrams = _filter_duplicates_by_key(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )
    covered_positions = F.transform(
        repeated_ngrams, lambda ngram: F.sequence(ngram["at"], ngram["at"] + width - 1)
    )
    return F.when(
        F.size(words) > width, F.size(F.array_distinct(F.flatten(covered_positions)))
    ).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return values that share a key with an adjacent value once sorted. Some may appear twice."""

    def collect_adjacent_duplicates(sorted_values: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(sorted_values) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: key(sorted_values[i]) == key(sorted_values[i - 1])
        )
        duplicates = F.flatten(
            F.transform(
                duplicate_indices,
                lambda i: F.array(sorted_values[i - 1], sorted_values[i]),
            )
        )
        return F.when(F.size(sorted_values) > 1, duplicates).otherwise(F.array())

    return _let(F.sort_array(values), collect_adjacent_duplicates)
