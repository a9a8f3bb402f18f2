"""Rule-based quality filtering with a failure bitmask per document.

A single pass over the texts records a few metrics per document and one bit for each failed rule. Policies, policy
comparisons and ablations then need only these rule results, which are about 1% of the size of the corpus.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.expressions import (
    WORD_PATTERN,
    evaluate_once,
    to_keyed_rows,
    let,
    row_key,
    text_or_empty,
    split_words,
)
from tallybook.llm.insults import INSULTS, count_lexicon_matches, max_matches_in_window
from tallybook.scale.key_filter import split_by_key

# Maps each rule to its failure condition. A rule's position is its bit in stored results, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 40 * n_letters",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 70 * word_chars",
    "unpunctuated": "n_words > 100 * (n_sentence_ends + 1)",
    "abusive": "n_insults >= 2 AND 100 * n_insults >= n_words",
    "diluted_abuse": "n_passage_insults >= 2 AND 100 * n_insults < n_words",
}
# `n_passage_insults` is the maximum insult count in a sliding window of this many words. Two insults are 1% of the
# window, so a passage that would fail "abusive" on its own is detected in a text of any length.
PASSAGE_WORDS = 200


@dataclass(frozen=True)
class FilterPolicy:
    """A document is kept if it fails no `fatal` rule and at most `tolerated` of the `soft` rules."""

    fatal: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        soft_failures = F.bit_count(failures.bitwiseAND(rule_mask(*self.soft)))
        return (failures.bitwiseAND(rule_mask(*self.fatal)) == 0) & (
            soft_failures <= self.tolerated
        )


# Policy versions must not change once they have been used.
POLICIES = {
    1: FilterPolicy(fatal=("too_short", "repeated_phrases")),
    2: FilterPolicy(
        fatal=("too_short", "repeated_phrases", "many_symbols", "shouting", "abusive"),
        soft=("repeated_lines", "odd_word_length", "few_letters", "unpunctuated"),
        tolerated=1,
    ),
    3: FilterPolicy(
        fatal=(
            "too_short",
            "repeated_phrases",
            "many_symbols",
            "shouting",
            "abusive",
            "diluted_abuse",
        ),
        soft=("repeated_lines", "odd_word_length", "few_letters", "unpunctuated"),
        tolerated=1,
    ),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[3]


def rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


def evaluate_rules(docs: DataFrame, insults: Collection[str] = INSULTS) -> DataFrame:
    """Return `doc_id`, the row `key`, the rule metrics and the `failures` bitmask for each row of `docs`.

    `insults` lists the words, or stems like "idiot*", counted by "abusive" and "diluted_abuse". The default covers
    only English; use `learn_insults` for other languages.

    Null text is treated as empty: all its metrics are 0 and it fails "too_short". Long texts are not truncated.
    Null and duplicate ids pass through unchanged, other columns are ignored, and empty input gives empty output.
    """
    with_metrics = docs.select(
        "doc_id",
        row_key().alias("key"),
        evaluate_once(_text_metrics(insults)).alias("counts"),
    )
    return with_metrics.select("doc_id", "key", "counts.*").withColumn(
        "failures", _failure_bitmask()
    )


def write_rule_results(
    docs: DataFrame, path: str, insults: Collection[str] = INSULTS
) -> DataFrame:
    """Write the rule results to a new Parquet directory and return a DataFrame that reads them back."""
    rule_results = evaluate_rules(docs, insults)
    rule_results.write.parquet(path)
    return docs.sparkSession.read.schema(rule_results.schema).parquet(path)


def filter_by_policy(
    docs: DataFrame,
    policy: FilterPolicy = CURRENT_POLICY,
    insults: Collection[str] = INSULTS,
) -> DataFrame:
    """Return the rows that pass `policy`, with all columns. Rules are evaluated inline, so no text is shuffled."""
    with_metrics = docs.select(
        F.struct("*").alias("row"),
        evaluate_once(_text_metrics(insults)).alias("counts"),
    )
    return (
        with_metrics.select("row", "counts.*")
        .filter(policy.keeps(_failure_bitmask()))
        .select("row.*")
    )


def drop_rejected(
    docs: DataFrame, rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Apply a policy to `docs` using stored rule results, without recomputing text metrics.

    Rows are matched on id and text, so rows with null or duplicate ids are filtered independently. Rows missing from
    `rule_results` are kept. All columns are preserved. Only texts that may be rejected are shuffled.
    """
    rejected_keys = rule_results.filter(~policy.keeps(F.col("failures"))).select("key")
    maybe_rejected, accepted = split_by_key(to_keyed_rows(docs), rejected_keys)
    return accepted.union(
        maybe_rejected.join(rejected_keys, "key", "left_anti")
    ).select("row.*")


def rule_ablations(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and the documents and words recovered by disabling it."""
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(rule_mask(name)).alias("bit"))
            for name in RULES
        ]
    )
    failures, bit = F.col("failures"), F.col("bit")
    is_recovered = policy.keeps(
        failures.bitwiseAND(F.bitwise_not(bit))
    ) & ~policy.keeps(failures)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        _count_failure_patterns(rule_results)
        .select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            sum_if("n_docs", failures.bitwiseAND(bit) != 0).alias("docs_failing"),
            sum_if("n_docs", is_recovered).alias("docs_regained"),
            sum_if("n_words", is_recovered).alias("words_regained"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old: FilterPolicy, new: FilterPolicy
) -> DataFrame:
    """Count documents and words grouped by `(kept_before, kept_after)`."""
    keep_flags = old.keeps(F.col("failures")).alias("kept_before"), new.keeps(
        F.col("failures")
    ).alias("kept_after")
    return (
        _count_failure_patterns(rule_results)
        .groupBy(*keep_flags)
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def _count_failure_patterns(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _failure_bitmask() -> Column:
    bits = [
        F.when(F.expr(condition), rule_mask(name)).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    return reduce(Column.bitwiseOR, bits)


def _text_metrics(insults: Collection[str]) -> Column:
    text = text_or_empty()
    parsed_text = F.struct(
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Prose is mostly lowercase letters and whitespace. Strip them once so the character counts share one full scan.
        F.regexp_replace(text, r"[a-z\s]+", "").alias("rest"),
        count_lexicon_matches(text, insults).alias("n_insults"),
    )

    def compute_metrics(parsed: Column) -> Column:
        def count_chars(exclude: str) -> Column:
            return F.length(F.regexp_replace(parsed.rest, exclude, ""))

        word_chars = F.length(F.concat_ws("", parsed.words))
        max_passage_insults = max_matches_in_window(text, insults, PASSAGE_WORDS)
        metrics = {
            "n_words": F.size(parsed.words),
            "word_chars": word_chars,
            "n_symbols": count_chars(exclude="[^#*$%&|<>]+"),
            "n_dup_lines": F.size(parsed.lines)
            - F.size(F.array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
            "n_lines": F.size(parsed.lines),
            "n_letters": word_chars - count_chars(exclude=r"[\p{L}\p{M}]+"),
            "n_capitals": count_chars(exclude=r"\P{Lu}+"),
            "n_sentence_ends": count_chars(exclude="[^.!?。！？।]+"),
            "n_insults": parsed.n_insults,
            "n_passage_insults": F.when(
                parsed.n_insults > 1, max_passage_insults
            ).otherwise(parsed.n_insults),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    return let(parsed_text, compute_metrics)


def _count_repeated_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are first sorted as packed integers, with a hash in the high bits and the position in the low bits. Only
    the few with a duplicate hash are then compared by text, which rules out hash collisions.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(ngram_size)]

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("at")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (ngram_size - 1), F.lit(0))
    )
    packed_ngrams = F.transform(
        start_words, lambda _, pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32) + pos
    )
    candidates = F.transform(
        _duplicates_by_key(packed_ngrams, lambda packed: F.shiftright(packed, 32)),
        unpack_ngram,
    )
    repeated = _duplicates_by_key(candidates, lambda ngram: ngram.words)
    positions = F.transform(
        repeated,
        lambda ngram: F.array(*[ngram.at + offset for offset in range(ngram_size)]),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
