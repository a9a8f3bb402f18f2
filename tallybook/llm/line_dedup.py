"""Corpus-wide deduplication of line sequences using content-defined chunking.

Chunk boundaries depend only on a rolling hash of the last few lines. A passage is therefore split at the same points
wherever it appears, and its interior chunks are identical across documents. A passage of only a few lines may have no
interior chunk, so the shortest line sequences that meet a word threshold are also chunks, regardless of line count.

Chunks are first counted by hash. Only those with a duplicate hash are then compared byte for byte.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.expressions import WORD_PATTERN, evaluate_once, to_keyed_rows, let
from tallybook.scale.key_filter import split_by_key
from tallybook.scale.scratch import materialized


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for how texts are chunked and which chunks are eligible for removal."""

    window: int = 2
    """Number of lines in the rolling hash window."""
    divisor: int = 2
    """A line is a cut point if its rolling hash is a multiple of this. 2 gives chunks of four lines on average."""
    min_bytes: int = 50
    """Chunks smaller than this, such as a few blank lines or closing braces, are never removed."""
    passage_words: int | None = 50
    """A sequence of lines with more words than this is a passage and also counts as a chunk. None disables passages."""


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from `text`, keeping the first occurrence of each. No rows are dropped.

    Lines are delimited by \\n and are never split. A chunk has at least two lines unless it is a passage. Occurrences
    are ordered by `doc_id` (nulls last), then by line; a hash breaks ties between texts with the same id. Duplicates
    within a text are also removed, and a duplicate document may end up empty, but the first occurrence of every line
    is kept.

    Null and empty texts are unchanged, and long texts are processed in full. Rows with the same id and text are
    treated as one document and get the same result. All other columns pass through, regardless of name. Empty input
    returns an empty DataFrame.
    """
    rows = to_keyed_rows(docs)
    # Intermediate tables grow with the corpus, so they are never broadcast and the plan is the same at any scale.
    candidates = materialized(
        _candidate_duplicate_spans(rows, config), "suspect-chunks"
    )
    duplicate_spans = F.array_except(
        "spans", F.coalesce("first_spans", F.array())
    ).alias("spans")
    removals = (
        candidates.hint("merge")
        .join(_first_occurrences(rows, candidates), "key", "left")
        .select("key", duplicate_spans)
    )
    removals = materialized(removals.filter(F.size("spans") > 0), "removed-chunks")

    affected, unaffected = split_by_key(rows, removals)
    deduplicated_text = let(
        _split_lines(), lambda lines: _remove_spans(lines, F.col("spans"))
    )
    new_text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(deduplicated_text)
    rewritten = affected.join(removals.hint("merge"), "key", "left")
    rewritten = rewritten.select(F.col("row").withField("text", new_text).alias("row"))
    return unaffected.select("row.*").union(rewritten.select("row.*"))


def chunk_spans(lines: Column, config: ChunkingConfig) -> Column:
    """Return the chunk spans for an array of lines, each encoded as 0-based start line * 2^32 + line count."""

    def starts_to_spans(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: _encode_span(
                start, F.coalesce(F.get(starts, i + 1), F.size(lines))
            ),
        )

    cuts = let(
        F.transform(lines, lambda line: F.xxhash64(line)),
        lambda hashes: _cut_points(hashes, config),
    )
    spans = F.when(
        F.size(lines) >= 2, let(let(cuts, _chunk_starts), starts_to_spans)
    ).otherwise(F.array())
    if config.passage_words is None:
        return spans
    word_counts = F.transform(
        lines, lambda line: F.regexp_count(line, F.lit(WORD_PATTERN))
    )
    return F.array_union(
        spans, let(word_counts, lambda counts: _passage_spans(counts, config))
    )


def _passage_spans(word_counts: Column, config: ChunkingConfig) -> Column:
    """Return the spans of the shortest passage starting at each line and the shortest passage ending at it.

    Neither depends on lines outside its span, so together they cover a duplicated sequence from end to end.
    """
    min_words = config.passage_words + 1

    def build_spans(word_to_line: Column, word_offsets: Column) -> Column:
        def shortest_spans(_: Column, i: Column) -> Column:
            last_line = F.get(word_to_line, F.get(word_offsets, i) + min_words - 1)
            first_line = F.get(word_to_line, F.get(word_offsets, i + 1) - min_words)
            return F.array(
                _encode_span(i, last_line + 1), _encode_span(first_line, i + 1)
            )

        return F.array_compact(F.flatten(F.transform(word_counts, shortest_spans)))

    # Map each word to its line. Capping at `min_words` is safe: a line that long completes any passage that reaches it.
    line_indices = F.flatten(
        F.transform(
            word_counts,
            lambda count, i: F.array_repeat(i, F.least(count, F.lit(min_words))),
        )
    )
    return let(
        line_indices,
        lambda word_to_line: let(
            _cumulative_word_counts(word_to_line, F.size(word_counts)),
            partial(build_spans, word_to_line),
        ),
    )


def _cumulative_word_counts(word_to_line: Column, n_lines: Column) -> Column:
    """Compute the cumulative word count before each line and after the last, in one pass over `word_to_line`."""

    def offsets_for_new_lines(line_index: Column, i: Column) -> Column:
        return F.array_repeat(
            i, line_index - F.coalesce(F.get(word_to_line, i - 1), F.lit(-1))
        )

    return F.flatten(
        F.transform(F.concat(word_to_line, F.array(n_lines)), offsets_for_new_lines)
    )


def _cut_points(hashes: Column, config: ChunkingConfig) -> Column:
    """Flag the lines that are cut points, based on the cyclic polynomial hash of the window ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )

    def is_cut_point(_: Column, i: Column) -> Column:
        terms = [
            rotate_left(F.coalesce(F.get(hashes, i - lag), F.lit(0)), lag)
            for lag in range(config.window)
        ]
        return reduce(Column.bitwiseXOR, terms) % config.divisor == 0

    return F.transform(hashes, is_cut_point)


def _chunk_starts(cuts: Column) -> Column:
    """Return the start line of each chunk.

    A cut point is used only if the previous line is not one and at least two lines follow. This local rule prevents
    single-line chunks.
    """

    def start_after_cut(is_cut: Column, i: Column) -> Column:
        return F.when(is_cut & ~F.get(cuts, i - 1) & (i + 2 < F.size(cuts)), i + 1)

    return F.concat(
        F.array(F.lit(0)), F.array_compact(F.transform(cuts, start_after_cut))
    )


def _candidate_duplicate_spans(rows: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return `(key, spans)` with each document's chunks whose hash occurs more than once in the corpus."""

    def hash_chunks(lines: Column) -> Column:
        def compute_digest(text: Column) -> Column:
            return F.when(F.octet_length(text) >= config.min_bytes, F.xxhash64(text))

        return F.transform(
            chunk_spans(lines, config),
            lambda span: F.struct(
                span.alias("span"),
                let(_span_text(lines, span), compute_digest).alias("digest"),
            ),
        )

    chunks = materialized(
        rows.select("key", F.inline(let(_split_lines(), hash_chunks))).dropna(
            subset="digest"
        ),
        "chunks",
    )
    # Materialize so that both sides of the join are shuffled, which lets AQE split partitions skewed by a hot chunk.
    duplicate_digests = materialized(
        chunks.groupBy("digest").count().filter("count > 1").select("digest"),
        "repeated-chunks",
    )
    candidates = chunks.join(duplicate_digests.hint("merge"), "digest", "left_semi")
    return candidates.groupBy("key").agg(F.collect_set("span").alias("spans"))


def _first_occurrences(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `(key, first_spans)` with the first occurrence of each candidate chunk.

    Grouping by chunk text provides the exact byte comparison. Partial aggregation reduces hot chunks within each task.
    """
    candidate_rows, _ = split_by_key(rows, candidates)
    candidate_rows = candidate_rows.join(candidates.hint("merge"), "key")
    # Passages overlap, so build their texts one row at a time rather than as one array per document.
    texts = candidate_rows.select(
        "key", "row.doc_id", "spans", evaluate_once(_split_lines()).alias("lines")
    )
    spans = texts.select("key", "doc_id", "lines", F.explode("spans").alias("span"))
    chunks = spans.select(
        "key",
        "doc_id",
        "span",
        _span_text(F.col("lines"), F.col("span")).alias("chunk"),
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnumbered"), "doc_id", "key", "span")
    first_occurrences = chunks.groupBy(F.xxhash64("chunk"), "chunk").agg(
        F.min(sort_key).alias("place")
    )
    return first_occurrences.groupBy("place.key").agg(
        F.collect_list("place.span").alias("first_spans")
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    removed_indices = F.flatten(
        F.transform(
            spans,
            lambda span: F.sequence(
                _span_start(span), _span_start(span) + _span_length(span) - 1
            ),
        )
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.concat_ws("\n", F.transform(retained_indices, lambda i: F.get(lines, i)))


def _split_lines() -> Column:
    return F.split("row.text", "\n")


def _span_text(lines: Column, span: Column) -> Column:
    return F.concat_ws("\n", F.slice(lines, _span_start(span) + 1, _span_length(span)))


def _encode_span(start: Column, end: Column) -> Column:
    return F.shiftleft(start.cast("long"), 32) + (end - start)


def _span_start(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _span_length(span: Column) -> Column:
    return span.bitwiseAND(0xFFFFFFFF).cast("int")
