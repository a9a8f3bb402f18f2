"""Find pairs of names whose trigram sets have a Jaccard similarity of at least 0.8.

Candidates are generated with MinHash LSH. Each band applies a different random permutation to the trigrams and buckets
a name by its first six. A pair at the threshold collides in a given band with a probability of about 20%, so the false
negative rate over 32 bands is below 0.2%. A candidate pair is emitted only for the first band in which it collides,
and is then verified by computing its exact similarity.

Nearly all buckets are small and are self-joined with one shuffle of four numeric columns. Large ones use a tiled join.
Hot buckets, caused by names with a long common substring, are split by each name's rarest trigrams. This is the
prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006), and it adds no false negatives.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.text import plain_form
from tallybook.operators.reconcile import distinct_names
from tallybook.scale.buckets import join_by_bucket
from tallybook.scale.key_filter import split_by_frequency
from tallybook.scale.lookup import lookup_join
from tallybook.scale.scratch import materialized
from tallybook.scale.sizing import repartition_for_growth

MIN_SIMILARITY = Decimal("0.8")
BANDS = 32
TRIGRAMS_PER_BUCKET = 6
HOT_BUCKET_THRESHOLD = 2000

# Each bucket member stores one tag per band (16 bits of its bucket hash), packed four to a column.
_TAG_COLUMNS = tuple(f"tags{index}" for index in range(BANDS // 4))
_MEMBER_COLUMNS = ("id", "size", "bits", "band", *_TAG_COLUMNS)


def near_duplicate_names(
    clients: DataFrame, hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return `(name_a, name_b, similarity)` for distinct stored names that are near duplicates.

    Names with the same normalized form are never missed by LSH.
    """
    names = (
        distinct_names(clients)
        .withColumn("form", plain_form("full_name"))
        .filter(F.length("form") >= 3)
    )
    name_index = index_normalized_names(names)
    self_pairs = name_index.filter(F.col("spellings") > 1).select("id", "id")
    similar_pairs = materialized(
        _filter_similar_pairs(
            candidate_pairs(name_index, hot_bucket_threshold)
            .distinct()
            .union(self_pairs),
            name_index,
        ),
        "alike",
    )

    is_one_to_one = (F.col("left_rows") == 1) & (F.col("right_rows") == 1)
    multi_spelling_pairs = similar_pairs.filter(~is_one_to_one).withColumn(
        "bucket", F.struct("form_a", "form_b")
    )

    def lookup_spellings(side: str, *columns: str) -> DataFrame:
        matched_forms = multi_spelling_pairs.select(
            F.col(f"form_{side}").alias("form"), "bucket", *columns
        )
        return lookup_join(names, matched_forms, "form", "inner").select(
            "bucket", F.col("full_name").alias(side), *columns
        )

    expanded = join_by_bucket(
        lookup_spellings("a", "similarity"), lookup_spellings("b"), multi_spelling_pairs
    )
    deduplicated = expanded.filter(
        (F.col("bucket.form_a") != F.col("bucket.form_b")) | (F.col("a") < F.col("b"))
    )
    pairs = deduplicated.select("a", "b", "similarity").union(
        similar_pairs.filter(is_one_to_one).select("a", "b", "similarity")
    )
    return pairs.select(
        F.least("a", "b").alias("name_a"),
        F.greatest("a", "b").alias("name_b"),
        "similarity",
    )


def index_normalized_names(names: DataFrame) -> DataFrame:
    """Return one row per normalized `form`, with an `id`, `spellings` count, sample `spelling` and trigram `hashes`."""
    forms = names.groupBy("form").agg(
        F.count("*").alias("spellings"), F.min("full_name").alias("spelling")
    )
    hashes = F.transform(_trigrams("form"), lambda trigram: F.xxhash64(trigram))
    name_index = repartition_for_growth(forms, BANDS).withColumns(
        {"hashes": hashes, "id": F.monotonically_increasing_id()}
    )
    return materialized(name_index, "forms")


def candidate_pairs(
    name_index: DataFrame, hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return LSH candidates as `(id_a, id_b)`. Only short names and hot buckets can produce duplicate pairs."""
    tags = {
        name: _pack_band_tags(first_band=4 * index)
        for index, name in enumerate(_TAG_COLUMNS)
    }
    signatures = materialized(_with_lsh_buckets(name_index), "banded").withColumns(tags)
    members = signatures.select("*", F.posexplode("buckets").alias("band", "bucket"))
    large_bucket_members, small_bucket_members = split_by_frequency(
        members, "bucket", identity="id"
    )
    return _small_bucket_pairs(small_bucket_members, signatures).union(
        _large_bucket_pairs(large_bucket_members, name_index, hot_bucket_threshold)
    )


def _small_bucket_pairs(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Self-join small buckets. Tags dominate row size, so they are looked up only after the bitmap filter.

    Both join sides have the same columns, so Spark reuses one shuffle. The join key's low bits hold length and band.
    """
    join_key = F.shiftleft("bucket", 16) + F.shiftleft("length", 8) + F.col("band")
    # With a nullable join key, Spark would add a filter to only one side and then shuffle each side separately.
    projected = members.select(F.coalesce(join_key, F.lit(0)), "id", "size", "bits")
    left, right = (
        projected.toDF("key", f"id_{side}", f"size_{side}", f"bits_{side}")
        for side in "ab"
    )
    collisions = left.join(right.hint("merge"), "key").filter(_passes_bitmap_filter())
    length = F.shiftright("key", 8).bitwiseAND(255).cast("int")
    band = F.col("key").bitwiseAND(255)
    pairs = collisions.groupBy("id_a", "id_b", length.alias("length")).agg(
        F.min(band).alias("band_a")
    )
    for side in "ab":
        tags = signatures.select(
            F.col("id").alias(f"id_{side}"), "length", *_TAG_COLUMNS
        )
        tags = tags.withColumnsRenamed(
            {name: f"{name}_{side}" for name in _TAG_COLUMNS}
        )
        pairs = lookup_join(pairs, tags, [f"id_{side}", "length"], "inner")
    return pairs.filter(~_matched_in_earlier_band()).select("id_a", "id_b")


def _large_bucket_pairs(
    members: DataFrame, name_index: DataFrame, hot_bucket_threshold: int
) -> DataFrame:
    """Self-join large buckets. Rows keep their tags so a large cluster's pairs are not shuffled once per band."""
    members = materialized(members.select("bucket", *_MEMBER_COLUMNS), "members")
    sizes = _bucket_sizes(members)
    hot_buckets = sizes.filter(F.col("left_rows") > hot_bucket_threshold).select(
        "bucket"
    )
    candidates = _pairs_within_buckets(
        members, sizes.filter(F.col("left_rows") <= hot_bucket_threshold)
    )
    if hot_buckets.isEmpty():
        return candidates
    hot_members = lookup_join(members, hot_buckets, "bucket", "left_semi").join(
        name_index.select("id", "hashes"), "id"
    )
    rebucketed = materialized(_split_by_rare_trigrams(hot_members), "split")
    return candidates.union(
        _pairs_within_buckets(rebucketed, _bucket_sizes(rebucketed))
    )


def _trigrams(column: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(column, F.lit("(?s)(?=(...)).")))


def _min_overlap(size: Column) -> Column:
    """Return the minimum overlap that a name with `size` trigrams needs to meet the similarity threshold."""
    return F.ceil(size * F.lit(MIN_SIMILARITY)).cast("int")


def _with_lsh_buckets(name_index: DataFrame) -> DataFrame:
    """Compute each normalized name's LSH `buckets`, trigram count and 64-bit trigram bitmap.

    Short names are bucketed on half their trigrams, and also on as many as a shorter match would use, giving one row
    per `length`.
    """

    def key_length(size: Column) -> Column:
        return F.least(F.lit(TRIGRAMS_PER_BUCKET), F.shiftright(size + 1, 1))

    def hash_band(band: Column) -> Column:
        permuted = F.sort_array(
            F.transform("hashes", lambda trigram: F.xxhash64(band, trigram))
        )
        return F.xxhash64(F.slice(permuted, 1, "length"))

    bitmap = F.expr(
        "aggregate(hashes, 0L, (bits, hash) -> bits ^ shiftleft(1L, int(hash & 63)))"
    )
    size = F.col("size")
    return (
        name_index.withColumns({"size": F.size("hashes"), "bits": bitmap})
        .withColumn(
            "length",
            F.explode(F.sequence(key_length(_min_overlap(size)), key_length(size))),
        )
        .withColumn(
            "buckets", F.transform(F.sequence(F.lit(1), F.lit(BANDS)), hash_band)
        )
        .select("id", "size", "bits", "length", "buckets")
    )


def _pack_band_tags(first_band: int) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(buckets[{first_band + k}] & 65535, {16 * k})" for k in range(4)
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr))


def _filter_similar_pairs(pairs: DataFrame, name_index: DataFrame) -> DataFrame:
    """Return pairs meeting the Jaccard threshold, with both forms, sample spellings `a`/`b` and spelling counts."""
    for side, count_column in (("a", "left_rows"), ("b", "right_rows")):
        lookup = name_index.select("id", "form", "hashes", "spelling", "spellings")
        pairs = lookup_join(
            pairs,
            lookup.toDF(
                f"id_{side}", f"form_{side}", f"set_{side}", side, count_column
            ),
            f"id_{side}",
        )
    with_overlap = pairs.withColumn(
        "shared", _evaluate_once(F.size(F.array_intersect("set_a", "set_b")))
    )
    scored = with_overlap.withColumn(
        "similarity",
        F.col("shared") / (F.size("set_a") + F.size("set_b") - F.col("shared")),
    )
    return scored.filter(F.col("similarity") >= float(MIN_SIMILARITY)).drop(
        "id_a", "id_b", "set_a", "set_b", "shared"
    )


def _bucket_sizes(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("left_rows"), F.count("*").alias("right_rows")
    )
    return materialized(sizes.filter(F.col("left_rows") > 1), "buckets")


def _pairs_within_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return same-bucket pairs that pass the bitmap filter and did not collide in an earlier band."""
    left, right = (
        members.toDF("bucket", *(f"{column}_{side}" for column in _MEMBER_COLUMNS))
        for side in "ab"
    )
    return (
        join_by_bucket(left, right, buckets)
        .filter(_passes_bitmap_filter() & ~_matched_in_earlier_band())
        .select("id_a", "id_b")
    )


def _passes_bitmap_filter() -> Column:
    """Check that `id_a < id_b` and that the bitmaps' Hamming distance does not rule out a match.

    Each differing bit implies a trigram that only one of the names has. This prunes nearly all chance collisions
    with a single comparison, before they are shuffled.
    """
    total_size = F.col("size_a") + F.col("size_b")
    hamming_distance = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    max_distance = F.ceil(
        total_size * float((1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY))
    )
    return (F.col("id_a") < F.col("id_b")) & (hamming_distance <= max_distance)


def _matched_in_earlier_band() -> Column:
    tag_matches = [
        f"(shiftright({tags}_a ^ {tags}_b, {16 * k}) & 65535) = 0"
        for tags in _TAG_COLUMNS
        for k in range(4)
    ]
    return F.expr(
        " OR ".join(
            f"(band_a > {band} AND {condition})"
            for band, condition in enumerate(tag_matches)
        )
    )


def _split_by_rare_trigrams(members: DataFrame) -> DataFrame:
    """Split buckets by prefix filtering: similar names must share one of their rarest trigrams within the bucket."""
    tokens = (
        materialized(members, "crowded")
        .withColumn("trigram", F.explode("hashes"))
        .drop("hashes")
    )
    frequencies = tokens.groupBy("bucket", "trigram").count()
    rarity_rank = F.row_number().over(
        Window.partitionBy("bucket", "id").orderBy("count", "trigram")
    )
    with_counts = lookup_join(
        tokens, materialized(frequencies, "frequencies"), ["bucket", "trigram"], "inner"
    )
    prefix_length = F.col("size") - _min_overlap(F.col("size")) + 1
    prefix_tokens = with_counts.withColumn("rarity", rarity_rank).filter(
        F.col("rarity") <= prefix_length
    )
    return prefix_tokens.select(
        F.xxhash64("bucket", "trigram").alias("bucket"), *_MEMBER_COLUMNS
    )
