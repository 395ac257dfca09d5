"""Document quality filtering based on distribution divergence, using only built-in DataFrame functions.

Prose has a stable distribution of character classes and of its language's most common words, whereas symbol noise,
all-caps text and keyword lists do not. Both histograms of a document are compared with language profiles using the
Jensen-Shannon distance. Scoring is row-wise, requires no shuffle, and takes O(n log n) time in the text length.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetzones.llm.common.columns import (
    WORD_CHARACTER,
    bind_once,
    positions,
    text_or_empty,
    split_words,
)
from fleetzones.operators.quantiles import median, compute_value_counts
from fleetzones.sources.storage import materialized

# Plain letters and spaces make up most of a text, so they are counted by subtraction and only the rest is regex-matched.
_PLAIN_ASCII = "[a-z ]+"
_PLAIN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CAPITALS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_BREAKS = r"\s\p{Z}"
_SENTENCE_MARKS = r""".,;:?'"()\-\p{Pi}\p{Pf}。，、"""
_SYMBOLS = r"#*$%&|<>"

_MAX_COMMON_WORD_LENGTH = 5
_REPEAT_NGRAM_SIZE = 3
_RATIO_RESOLUTION = 10_000


@dataclass(frozen=True)
class LanguageProfile:
    """Normalized histograms for a language. `word_shares` has one bin per common word and a final bin for all others."""

    lang: str
    character_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class QualityRules:
    """Length and repetition thresholds, and the maximum distances (0 to 1) allowed for a long document.

    Short documents deviate from the profile due to sampling noise, so the squared thresholds are raised by
    `noise_margin` times the expected divergence for a sample of that length. The adjusted word threshold stays below
    the distance of a text with no common words, so short keyword lists are still rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.25
    noise_margin: float = 1.5


def fit_language_profiles(
    docs: DataFrame, common_words: int = 12, max_languages: int = 256
) -> list[LanguageProfile]:
    """Fit a profile for each of the top `max_languages` values of `lang` by word count, using all their documents.

    Common words are the most frequent words of up to five letters (case-sensitive). Character shares are medians
    across documents, with additive smoothing so that none is 0. Rows with a null `lang` are ignored.
    """
    texts = docs.where(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    words = texts.select("lang", explode(split_words(col("text"))).alias("word"))
    short_word = when(length("word") <= _MAX_COMMON_WORD_LENGTH, col("word")).alias(
        "word"
    )
    with materialized(
        words.groupBy("lang", short_word).agg(F.count("*").alias("n"))
    ) as counts:
        vocabularies = (
            counts.where(col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
            .withColumn(
                "rank",
                row_number().over(
                    Window.partitionBy("lang").orderBy(desc("n"), "word")
                ),
            )
            .where(col("rank") <= common_words)
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("rank", "word", "n"))).alias("common"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("words"))
        joined = totals.join(vocabularies, "lang").join(
            _compute_median_character_ratios(texts), "lang"
        )
        languages = joined.orderBy(desc("words"), "lang").limit(max_languages).collect()
    return [
        LanguageProfile(
            row.lang,
            _normalize_counts([scaled_ratio + 1 for scaled_ratio in row.characters]),
            tuple(entry.word for entry in row.common),
            _normalize_counts(
                [
                    *(entry.n for entry in row.common),
                    row.words - sum(entry.n for entry in row.common),
                ]
            ),
        )
        for row in languages
    ]


def score_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, distances to the nearest profile, and `kept` flag.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an
    earlier line) and `n_repeat_words` (words covered by repeated trigrams). Documents that are too short for a
    histogram or too repetitive are flagged `base_failed`. The rest are kept if `character_distance` and
    `word_distance` are within the thresholds in `rules`. The nearest profile is the one with the smallest word
    distance, with ties broken by language name, so no language label is needed. If `profiles` is empty, the distances
    are null and only the length and repetition checks apply.

    Null text counts as zero words. Texts are never truncated, and null ids and duplicate rows are preserved.
    """
    words = col("words")
    text = col("text")
    non_plain = col("unusual")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    tokenized = _with_columns_evaluated_once(
        texts, words=split_words(text), unusual=_strip_plain_characters(text)
    )
    vocabulary = sorted({word for profile in profiles for word in profile.common_words})
    metrics = _with_columns_evaluated_once(
        tokenized,
        n_words=size(words).cast("long"),
        word_chars=length(array_join(words, "")).cast("long"),
        n_symbols=_count_matching_characters(non_plain, _SYMBOLS).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=_count_repeated_ngram_words(words).cast("long"),
        characters=_count_character_classes(text, non_plain),
        common=_word_frequencies(F.filter(words, lambda word: word.isin(vocabulary))),
    )
    scored = _with_columns_evaluated_once(
        metrics, nearest=_compare_to_nearest_profile(profiles, rules)
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & coalesce("nearest.is_close", lit(True))).alias("kept"),
        *(
            "nearest.reference_lang",
            "nearest.character_distance",
            "nearest.word_distance",
        ),
    )


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the distance between `counts` (not all 0) and `probabilities`: 0 for equal distributions, 1 for disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def divergence(total: Column) -> Column:
        return (
            _array_sum(
                zip_with(
                    counts,
                    probabilities,
                    lambda n, q: kl_term(n / total, q) + kl_term(q, n / total),
                )
            )
            / 2
        )

    return sqrt(greatest(bind_once(_array_sum(counts), divergence), lit(0.0)))


def _compute_median_character_ratios(texts: DataFrame) -> DataFrame:
    """Return each character class's median ratio per `lang`, as `characters`. Medians are robust to junk documents."""
    text = col("text")
    counts = _count_character_classes(text, _strip_plain_characters(text))
    class_counts = texts.where(text != "").select(
        "lang", length(text).alias("length"), counts.alias("counts")
    )
    ratios = class_counts.select(
        "lang", "length", posexplode("counts").alias("class", "n")
    ).select(
        "lang",
        "class",
        F.round(col("n") / col("length") * _RATIO_RESOLUTION).alias("share"),
    )
    return (
        compute_value_counts(ratios, ["lang", "class"], "share")
        .groupBy("lang", "class")
        .agg(median("share").alias("share"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("class", "share")))["share"].alias(
                "characters"
            )
        )
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator, which keeps the optimizer from inlining them into later lambdas."""
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def _compare_to_nearest_profile(
    profiles: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    """Compare a row with the nearest profile by word distance. Requires `common`, `n_words` and `characters` columns."""
    common_counts = col("common")
    n_words = col("n_words")
    char_counts = col("characters")

    def is_within_tolerance(
        distance: Column, threshold: float, n_bins: Column, sample_size: Column
    ) -> Column:
        return distance**2 <= threshold**2 + rules.noise_margin * (n_bins - 1) / (
            8 * math.log(2) * sample_size
        )

    def compute_word_distance(profile: Column) -> Column:
        counts = transform(
            profile["common_words"], lambda word: coalesce(common_counts[word], lit(0))
        )
        with_other_bin = bind_once(
            counts,
            lambda bins: array_append(bins, (n_words - _array_sum(bins)).cast("int")),
        )
        return bind_once(
            with_other_bin,
            lambda histogram: jensen_shannon_distance(
                histogram, profile["word_shares"]
            ),
        )

    def evaluate_match(nearest: Column) -> Column:
        profile = nearest["reference"]
        word_distance = nearest["distance"]
        char_distance = jensen_shannon_distance(
            char_counts, profile["character_shares"]
        )
        keyword_list_histogram = array_append(
            array_repeat(lit(0), size(profile["common_words"])), 1
        )
        below_keyword_baseline = word_distance < jensen_shannon_distance(
            keyword_list_histogram, profile["word_shares"]
        )
        within_tolerance = is_within_tolerance(
            word_distance,
            rules.max_word_distance,
            size(profile["word_shares"]),
            n_words,
        )
        words_pass = (word_distance <= rules.max_word_distance) | (
            within_tolerance & below_keyword_baseline
        )
        chars_pass = is_within_tolerance(
            char_distance,
            rules.max_character_distance,
            size(char_counts),
            _array_sum(char_counts),
        )
        return struct(
            profile["lang"].alias("reference_lang"),
            char_distance.alias("character_distance"),
            word_distance.alias("word_distance"),
            (words_pass & chars_pass).alias("is_close"),
        )

    candidates = transform(
        _profiles_to_literal(profiles),
        lambda p: struct(
            compute_word_distance(p).alias("distance"), p.alias("reference")
        ),
    )
    return when(
        lit(bool(profiles)) & (n_words > 0),
        bind_once(array_min(candidates), evaluate_match),
    )


def _profiles_to_literal(profiles: Sequence[LanguageProfile]) -> Column:
    structs = [
        struct(
            *map(
                lit,
                (
                    p.lang,
                    list(p.character_shares),
                    list(p.common_words),
                    list(p.word_shares),
                ),
            )
        )
        for p in profiles
    ]
    fields = "lang string, character_shares array<double>, common_words array<string>, word_shares array<double>"
    return array(*structs).cast(f"array<struct<{fields}>>")


def _word_frequencies(words: Column) -> Column:
    """Return a map from each word to its count."""

    def build_count_map(tokens: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return struct(word, size(tokens) - size(array_remove(tokens, word)))

        return map_from_entries(transform(array_distinct(tokens), build_entry))

    return bind_once(words, build_count_map)


def _strip_plain_characters(text: Column) -> Column:
    return regexp_replace(regexp_replace(text, _PLAIN_ASCII, ""), _PLAIN, "")


def _count_matching_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _count_character_classes(text: Column, non_plain: Column) -> Column:
    """Return the counts of plain letters, whitespace, capitals, digits, punctuation and all other characters."""

    def build_histogram(raw_counts: Column) -> Column:
        spaces, remaining, breaks, capitals, digits, punctuation = (
            raw_counts[i] for i in range(6)
        )
        plain = length(text) - spaces - remaining
        others = remaining - breaks - capitals - digits - punctuation
        return array(plain, spaces + breaks, capitals, digits, punctuation, others)

    def compute_raw_counts(chars: Column) -> Column:
        spaces = octet_length(text) - octet_length(replace(text, lit(" "), lit("")))
        class_counts = [
            _count_matching_characters(chars, pattern)
            for pattern in (_BREAKS, _CAPITALS, _DIGITS, _SENTENCE_MARKS)
        ]
        return array(spaces, length(chars), *class_counts)

    return bind_once(bind_once(non_plain, compute_raw_counts), build_histogram)


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    return bind_once(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram's hash and start position are packed into one long. Sorting these finds the few candidate duplicates
    cheaply, and comparing their actual words then rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]

    def find_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
        def has_same_key(
            ordered: Column, item: Column, neighbor_index: Column
        ) -> Column:
            return key_fn(item) == key_fn(get(ordered, neighbor_index))

        return bind_once(
            sort_array(items),
            lambda ordered: F.filter(
                ordered,
                lambda x, i: has_same_key(ordered, x, i - 1)
                | has_same_key(ordered, x, i + 1),
            ),
        )

    def unpack_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(
                    get(starts, i + 1) - start, lit(_REPEAT_NGRAM_SIZE)
                ),
            )
        )

    starts = positions(size(words) - _REPEAT_NGRAM_SIZE + 1)
    packed_keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = transform(
        find_duplicates(packed_keys, lambda key: shiftright(key, 32)), unpack_ngram
    )
    duplicates = find_duplicates(candidates, lambda candidate: candidate["words"])
    return bind_once(sort_array(duplicates["start"]), count_covered_words)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Sequence[float]) -> tuple[float, ...]:
    return tuple(count / sum(counts) for count in counts)
