"""Quality filters based on repetition counts and divergence from per-language distributions.

Each text is summarised by two histograms: character classes, and frequencies of a language's common
words (with one bin for all other words). A text is rejected if either histogram is too far, by
Jensen-Shannon distance, from every language reference. Short texts have noisy histograms, so they
get a higher threshold, and the shortest skip the check entirely.

Implemented entirely with Spark SQL expressions. Applying the rules takes one scan and no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.columns import ColumnNamespace, let, text_or_empty
from sensorlake.operators.shaping import compute_once
from sensorlake.session import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_WINDOW_SIZE = 5

# Lowercase and caseless letters, uppercase letters, sentence punctuation, digits. The character
# histogram bins are whitespace, then these classes, then all other characters.
_CHARACTER_CLASSES = (
    r"[a-z\p{Ll}\p{Lo}\p{M}]+",
    r"\p{L}+",
    r"[\p{P}&&[^#*%&@/\\_]]+",
    r"\p{N}+",
)

_MAX_COMMON_WORD_LENGTH = 5
_PANELS = 3
_REFERENCES_SCHEMA = (
    "array<struct<characters array<double>, words array<string>, shares array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of character classes and common words for one language."""

    lang: str
    characters: Sequence[float]
    words: Sequence[str]
    shares: Sequence[float]


@dataclass(frozen=True)
class Tolerance:
    """Distance threshold ``sqrt(distance**2 + noise / n)`` for histograms of ``n >= min_size`` items."""

    distance: float
    noise: float
    min_size: int

    def exceeded(self, distance: Column, size: Column) -> Column:
        threshold = F.sqrt(self.distance**2 + F.try_divide(F.lit(self.noise), size))
        return F.coalesce(
            (size >= self.min_size) & (distance > threshold), F.lit(False)
        )


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_percent: int = 20
    characters: Tolerance = Tolerance(distance=0.15, noise=18, min_size=200)
    words: Tolerance = Tolerance(distance=0.26, noise=8, min_size=50)


def fit_references(
    documents: DataFrame,
    num_common_words: int = 16,
    min_documents: int = 10,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """Fit per-language reference distributions on all ``lang`` and ``text`` values in the corpus.

    Covers the ``max_languages`` largest languages with at least ``min_documents`` distinct texts.
    Medians make the fit robust to junk and duplicates: a character class's frequency is its median
    over distinct texts, and a word's is its median over three hash buckets, where all duplicates of
    a text fall in the same bucket.
    """
    texts = documents.select("lang", text_or_empty("text").alias("text"))
    texts = texts.where("lang IS NOT NULL AND text != ''")
    char_freqs = _median_character_shares(texts, min_documents, max_languages)
    word_freqs = _median_word_shares(
        texts.where(F.col("lang").isin(*char_freqs)), num_common_words
    )
    return [
        LanguageReference(
            lang, freqs, list(word_freqs[lang]), list(word_freqs[lang].values())
        )
        for lang, freqs in sorted(char_freqs.items())
        if lang in word_freqs
    ]


def apply_rules(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each full ``text``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text.
    - ``base_failed``: too few words or too many repeated words.
    - ``char_distance``, ``word_distance``: distance to the nearest reference, from 0 to 1.
    - ``kept``: not ``base_failed``, and neither distance exceeds its tolerance.

    A null or empty text has no words and fails. If its ``lang`` has no reference, a text has null
    distances and only the base rules apply; a text with a null ``lang`` is compared as usual.
    All rows, including duplicates, and other columns are preserved; those above are overwritten.
    """
    languages = [reference.lang for reference in references]
    is_comparable = F.col("lang").isNull() | F.col("lang").isin(*languages)
    namespace = ColumnNamespace(
        documents, text=text_or_empty("text"), comparable=is_comparable
    )
    metrics_expr = let(
        F.col("text"), lambda text: _compute_text_metrics(text, references)
    )
    metrics_df = compute_once(namespace.rows, "found", metrics_expr)
    metrics = F.col("found")

    too_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | too_repetitive
    char_distance = F.when(F.col("comparable"), metrics.char_distance)
    word_distance = F.when(F.col("comparable"), metrics.word_distance)
    is_char_outlier = rules.characters.exceeded(char_distance, metrics.n_chars)
    is_word_outlier = rules.words.exceeded(word_distance, metrics.n_words)
    return namespace.result(
        metrics_df,
        **{name: metrics[name] for name in BASE_COUNTS},
        base_failed=base_failed,
        kept=~(base_failed | is_char_outlier | is_word_outlier),
        char_distance=char_distance,
        word_distance=word_distance,
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the distance between two arrays that each sum to 1: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(
            F.zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p))
        )
        / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _compute_text_metrics(
    text: Column, references: Sequence[LanguageReference]
) -> Column:
    refs_col = F.from_json(
        F.lit(json.dumps([asdict(ref) for ref in references])), _REFERENCES_SCHEMA
    )
    vocabulary = sorted({word for reference in references for word in reference.words})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_metrics(words: Column, histogram: Column) -> Column:
        n_words = F.size(words).cast("long")
        common_words = F.filter(words, lambda word: word.isin(*vocabulary))
        word_distances = let(
            common_words,
            lambda hits: F.transform(
                refs_col, lambda ref: _word_distance(hits, n_words, ref)
            ),
        )
        char_distances = F.transform(
            refs_col,
            lambda ref: jensen_shannon_distance(histogram.shares, ref.characters),
        )
        fields = {
            "n_words": n_words,
            "n_chars": histogram.n_chars,
            "word_chars": histogram.word_chars.cast("long"),
            "n_symbols": histogram.n_symbols.cast("long"),
            "n_dup_lines": let(lines, _count_duplicates).cast("long"),
            "n_repeat_words": _count_repeated_words(words).cast("long"),
            "char_distance": F.when(n_words > 0, F.array_min(char_distances)),
            "word_distance": F.when(n_words > 0, F.array_min(word_distances)),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def compute_from_words(words: Column) -> Column:
        return let(
            _character_histogram(text, F.concat_ws("", words)),
            lambda hist: build_metrics(words, hist),
        )

    return let(_split_words(text), compute_from_words)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _character_histogram(text: Column, non_whitespace: Column) -> Column:
    """Count character classes by stripping them in order, so each regex scans only the remainder."""

    def strip_classes(
        remaining: Column, lengths: list[Column], patterns: Sequence[str]
    ) -> Column:
        lengths = [*lengths, F.length(remaining)]
        if patterns:
            stripped = F.regexp_replace(remaining, patterns[0], "")
            return let(
                stripped, lambda chars: strip_classes(chars, lengths, patterns[1:])
            )
        n_symbols = F.length(F.regexp_replace(remaining, _NON_SYMBOL_PATTERN, ""))
        return let(
            F.array(*lengths, F.lit(0)),
            lambda arr: build_histogram(arr, len(lengths), n_symbols),
        )

    def build_histogram(lengths: Column, n_bins: int, n_symbols: Column) -> Column:
        freqs = [
            F.try_divide(lengths[i] - lengths[i + 1], lengths[0]) for i in range(n_bins)
        ]
        return F.struct(
            lengths[0].alias("n_chars"),
            lengths[1].alias("word_chars"),
            n_symbols.alias("n_symbols"),
            F.array(*freqs).alias("shares"),
        )

    return let(
        non_whitespace,
        lambda chars: strip_classes(chars, [F.length(text)], _CHARACTER_CLASSES),
    )


def _word_distance(common_words: Column, n_words: Column, reference: Column) -> Column:
    def append_other_bin(freqs: Column) -> Column:
        return F.array_append(freqs, F.greatest(1 - _array_sum(freqs), F.lit(0.0)))

    def word_frequency(word: Column) -> Column:
        return (
            F.size(common_words) - F.size(F.array_remove(common_words, word))
        ) / n_words

    observed = let(F.transform(reference.words, word_frequency), append_other_bin)
    return jensen_shannon_distance(observed, append_other_bin(reference.shares))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash, and are sorted only if the text has a duplicate hash.
    """
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_SIZE)
    ngram_hashes = F.transform(
        starts, lambda i: F.xxhash64(*[words[i + k] for k in range(_WINDOW_SIZE)])
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            neighbours = (
                F.get(sorted_ngrams, i - 1).hash,
                F.get(sorted_ngrams, i + 1).hash,
            )
            return (ngram.hash == neighbours[0]) | (ngram.hash == neighbours[1])

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(duplicate_starts, i + 1) - start, F.lit(_WINDOW_SIZE))

        return _array_sum(F.transform(duplicate_starts, non_overlapping_length))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        duplicate_starts = let(F.sort_array(ngrams), find_duplicate_starts)
        return F.when(
            _count_duplicates(hashes) > 0, let(duplicate_starts, count_covered_words)
        )

    return F.coalesce(
        F.when(F.size(words) > _WINDOW_SIZE, let(ngram_hashes, count_from_hashes)),
        F.lit(0),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _median_character_shares(
    texts: DataFrame, min_documents: int, max_languages: int
) -> dict[str, list[float]]:
    def char_frequencies(text: Column) -> Column:
        non_whitespace = F.regexp_replace(
            F.replace(text, F.lit(" ")), r"[\x09-\x0D]", ""
        )
        return _character_histogram(text, non_whitespace).shares

    # The median aggregate stores a count per distinct value, so rounding bounds its memory usage.
    bins = range(len(_CHARACTER_CLASSES) + 2)
    medians = F.array(*[F.median(F.round(F.col("shares")[i], 3)) for i in bins])
    languages = (
        compute_once(texts, "shares", let(F.col("text"), char_frequencies))
        .select("lang", F.xxhash64("text"), "shares")
        .distinct()
        .groupBy("lang")
        .agg(F.count("*").alias("documents"), medians.alias("medians"))
        .where((F.col("documents") >= min_documents) & (F.array_max("medians") > 0))
        .orderBy(F.desc("documents"), "lang")
        .take(max_languages)
    )
    return {
        row.lang: [freq / sum(row.medians) for freq in row.medians] for row in languages
    }


def _median_word_shares(
    texts: DataFrame, num_common_words: int
) -> dict[str, dict[str, float]]:
    """Return each language's most common words with their median frequency across hash buckets.

    Only short, alphabetic words qualify. Longer words are counted together under a null key.
    """
    bucket = F.pmod(F.xxhash64("text"), _PANELS).alias("panel")
    short_word = F.when(F.length("word") <= _MAX_COMMON_WORD_LENGTH, F.col("word"))
    counts = materialize(
        texts.select("lang", bucket, _split_words(F.col("text")).alias("words"))
        .select("lang", "panel", F.explode_outer("words").alias("word"))
        .groupBy("lang", short_word.alias("word"))
        .agg(*[F.count_if(F.col("panel") == k).alias(f"n{k}") for k in range(_PANELS)])
    )
    totals = counts.groupBy("lang").agg(
        *[F.sum(f"n{k}").alias(f"all{k}") for k in range(_PANELS)]
    )
    bucket_freqs = [
        F.col(f"n{k}") / F.greatest(f"all{k}", F.lit(1)) for k in range(_PANELS)
    ]
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("share"), "word")
    )
    top_words = (
        counts.where(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"))
        .join(F.broadcast(totals), "lang")
        .select(
            "lang",
            "word",
            F.sort_array(F.array(*bucket_freqs))[_PANELS // 2].alias("share"),
        )
        .where("share > 0")
        .withColumn("place", rank)
        .where(F.col("place") <= num_common_words)
    )
    freqs_by_lang: dict[str, dict[str, float]] = {}
    for row in sorted(top_words.collect(), key=lambda row: row.place):
        freqs_by_lang.setdefault(row.lang, {})[row.word] = row.share
    return freqs_by_lang
