"""Lexicon for the abusive language quality rule.

An entry is either a word or a stem followed by *, which matches any word with that prefix. A static lexicon covers
only one language. When toxicity labels are available, it is extended with words and stems that are frequent in toxic
documents and rare in non-toxic ones.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.expressions import WORD_PATTERN, let, split_words
from tallybook.scale.scratch import materialized

# Common English insults. The rule requires multiple matches per text, since some have harmless uses.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)
# Length of a learned stem in characters. Individual inflections of an insult may be too rare to learn on their own.
STEM_LENGTH = 5
# Words longer than this are learned only as stems.
MAX_WORD_LENGTH = 64
# Punctuation ignored at the end of a word. Includes * so that a word is never mistaken for a stem.
TRAILING_PUNCTUATION = ".,!?*"


@dataclass(frozen=True)
class LexiconConfig:
    """Thresholds for adding a word or stem to the lexicon, and size limits for training."""

    min_texts: int = 5
    """Minimum number of toxic texts that must use the word, each in a distinct context."""
    lift: float = 40.0
    """Minimum ratio of the word's relative document frequency in toxic texts to that in non-toxic texts."""
    max_labelled: int = 20_000
    """Maximum number of labelled documents. Larger sets are sampled by a hash of the id."""
    max_words: int = 50_000
    """Maximum vocabulary size. The words and stems that occur in the most toxic texts are kept."""


def count_lexicon_matches(text: Column, lexicon: Collection[str]) -> Column:
    """Count the words in `text` that match the lexicon in a single pass, ignoring case and trailing punctuation."""
    return F.regexp_count(
        F.concat(F.lit(" "), F.lower(text)), F.lit(_build_lexicon_pattern(lexicon))
    )


def max_matches_in_window(
    text: Column, lexicon: Collection[str], window_size: int
) -> Column:
    """Return the maximum `count_lexicon_matches` over a sliding window of `window_size` words.

    Windows span line breaks. A text shorter than the window is treated as a single window.
    """

    def max_window_count(running_totals: Column) -> Column:
        window_counts = F.transform(
            running_totals,
            lambda total, i: total
            - F.coalesce(F.get(running_totals, i - window_size), F.lit(0)),
        )
        return F.coalesce(F.array_max(window_counts), F.lit(0))

    # With a line break before each match and nowhere else, a word's line index is the running total of matches.
    single_line = F.concat(
        F.lit(" "), F.replace(F.lower(text), F.lit("\n"), F.lit(" "))
    )
    lines = F.split(
        F.regexp_replace(single_line, _build_lexicon_pattern(lexicon), "\n*"), "\n"
    )
    totals_by_line = F.transform(
        lines,
        lambda line, i: F.array_repeat(i, F.regexp_count(line, F.lit(WORD_PATTERN))),
    )
    return let(F.flatten(totals_by_line), max_window_count)


def learn_insults(
    docs: DataFrame, labels: DataFrame, config: LexiconConfig = LexiconConfig()
) -> list[str]:
    """Learn a sorted list of lexicon entries that indicate toxicity. `labels` has `doc_id` and a 0/1 `toxic` column.

    Labels containing nulls are ignored, as are documents with conflicting labels or null text. Texts are never
    truncated, and duplicate toxic texts count once. Ties at a size limit go to the lower id or word. Other columns
    are ignored. Returns an empty list if either class has too few examples.
    """
    examples = materialized(
        _labelled_texts(docs, labels, config.max_labelled), "labelled-texts"
    )
    n_toxic, n_non_toxic = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if n_toxic < config.min_texts:
        return []

    toxic_counts = _distinct_context_occurrences(examples.filter("toxic")).filter(
        F.col("in_toxic") >= config.min_texts
    )
    vocabulary = materialized(
        toxic_counts.sort(F.desc("in_toxic"), "word").limit(config.max_words),
        "vocabulary",
    )
    entries = F.array_distinct(
        F.flatten(
            F.transform(
                _normalize_words(split_words(F.col("text"))), _candidate_entries
            )
        )
    )
    non_toxic_entries = examples.filter("NOT toxic").select(
        F.explode(entries).alias("word")
    )
    non_toxic_counts = (
        non_toxic_entries.join(F.broadcast(vocabulary), "word", "left_semi")
        .groupBy("word")
        .count()
    )
    # Add-one smoothing, so that words are not flagged just for being absent from a small non-toxic sample.
    non_toxic_rate = (F.coalesce("count", F.lit(0)) + 1) / (n_non_toxic + 1)
    is_insult = F.col("in_toxic") / n_toxic >= config.lift * non_toxic_rate
    return sorted(
        row.word
        for row in vocabulary.join(non_toxic_counts, "word", "left")
        .filter(is_insult)
        .collect()
    )


def _build_lexicon_pattern(lexicon: Collection[str]) -> str:
    return r"\s" + _build_trie_pattern(
        sorted({entry.lower() for entry in lexicon if entry.rstrip("*")})
    )


def _build_trie_pattern(entries: list[str]) -> str:
    """Build a trie regex from sorted entries. Shared prefixes are matched once, so large lexicons add little cost."""
    if "*" in entries:
        return ""
    branches = [
        (
            re.escape(first_char) + _build_trie_pattern([entry[1:] for entry in group])
            if first_char
            else rf"[{TRAILING_PUNCTUATION}]*+(?!\S)"
        )
        for first_char, group in groupby(entries, key=lambda entry: entry[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


def _labelled_texts(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("toxic").alias("share"))
        .filter("share IN (0, 1)")
    )
    sampled_labels = consistent_labels.sort(F.xxhash64("doc_id"), "doc_id").limit(
        max_docs
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna(subset="text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return texts.select("doc_id", "text", (F.col("share") == 1).alias("toxic"))


def _distinct_context_occurrences(texts: DataFrame) -> DataFrame:
    """Return document counts as `(word, in_toxic)`, counting only the first text per word and pair of neighbours."""

    def with_context(words: Column) -> Column:
        def hash_neighbours(i: Column) -> Column:
            return F.hash(F.get(words, i - 1), F.get(words, i + 1))

        return F.transform(
            words,
            lambda word, i: F.struct(
                word.alias("word"), hash_neighbours(i).alias("neighbours")
            ),
        )

    occurrences = texts.select(
        "doc_id",
        F.inline(let(_normalize_words(split_words(F.col("text"))), with_context)),
    ).filter("word != ''")
    entries = occurrences.withColumn(
        "word", F.explode(_candidate_entries(F.col("word")))
    )
    first_occurrences = entries.groupBy("word", "neighbours").agg(
        F.min("doc_id").alias("doc_id")
    )
    return first_occurrences.groupBy("word").agg(
        F.count_distinct("doc_id").alias("in_toxic")
    )


def _candidate_entries(word: Column) -> Column:
    stem = F.concat(F.substring(word, 1, STEM_LENGTH), F.lit("*"))
    return (
        F.when(F.length(word) < STEM_LENGTH, F.array(word))
        .when(F.length(word) > MAX_WORD_LENGTH, F.array(stem))
        .otherwise(F.array(word, stem))
    )


def _normalize_words(words: Column) -> Column:
    return F.transform(
        words, lambda word: F.lower(F.rtrim(word, F.lit(TRAILING_PUNCTUATION)))
    )
