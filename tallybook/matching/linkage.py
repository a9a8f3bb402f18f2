"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969) for client records.

Record pairs are compared on name, email, phone and address. Each comparison is equal, close, different or missing. The
model estimates how often each outcome occurs among true matches (m-probability) and by chance (u-probability). Exact
matches use a term frequency adjustment, so a placeholder such as 000-000-0000 carries almost no weight. Missing values
carry none.

Blocking: for each subset of fields, a record is compared with the first record that matches it exactly on that subset.
This bounds the comparisons per record regardless of block size. Within a single-field block, it is also compared with
the first record for each fuzzy match on another field, so an unrelated record cannot mask a true match.

For most values, the records that share them also agree on the other fields, so these rules only yield the value's first
record. The fields that vary within each block are therefore computed once, and records are reshuffled only for those.
"""

import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.emails import email_key
from tallybook.functions.text import empty_to_null, has_content, phone_digits, scrub
from tallybook.functions.values import read_client_id
from tallybook.matching.spelling import MAX_EDITS, fuzzy_match_within_groups
from tallybook.operators.combine import union_with_label
from tallybook.scale.key_filter import prefilter_by_key, split_by_frequency
from tallybook.scale.lookup import lookup_join
from tallybook.scale.scratch import materialized

FIELDS = ("name", "email", "phone", "address")
OUTCOMES = EQUAL, CLOSE, DIFFERENT, MISSING = range(4)

_RECORD_COLUMNS = ("origin", "row_pos", "client_id", "full_name")

# A record's value slots, each as (field, index in the field's array).
_SLOTS = (("name", 0), ("email", 0), ("phone", 0), ("phone", 1), ("address", 0))


@dataclass(frozen=True)
class MatchModel:
    """Prior log2 odds that two records match, and per-field log2 match weights for each of `OUTCOMES`.

    An exact match also adds the value's rarity as a term frequency adjustment.
    """

    prior: float
    weights: Mapping[str, list[float]]

    def weight(self) -> Column:
        """Return the total match weight, in bits, for a row of `compare_candidates`."""
        return sum(
            (F.lit(self.weights[field])[F.col(field)] for field in FIELDS),
            F.col("rarity"),
        )

    def preference(self) -> Column:
        """Return `weight` adjusted for ranking candidates, so a fuzzy match never outscores an exact match."""

        def excess_weight(field: str) -> Column:
            excess = (
                self.weights[field][CLOSE]
                - self.weights[field][EQUAL]
                - F.col(f"own_rarity.{field}")
            )
            return F.when((F.col(field) == CLOSE) & (excess > 0), excess).otherwise(0.0)

        return F.round(self.weight() - sum(map(excess_weight, FIELDS)), 9)


def find_likely_duplicates(
    snapshot: DataFrame, clients: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Fit the match model on all stored and exported client records and return the likely duplicates."""
    records = prepare_records(snapshot, clients)
    candidates = compare_candidates(records)
    return best_matches(
        candidates, fit_match_model(records, candidates), min_probability
    )


def prepare_records(snapshot: DataFrame, clients: DataFrame) -> DataFrame:
    """Return deduplicated client rows with `record`, `id`, normalized value arrays per field, and `holders` stats.

    IDs give a deterministic order, with stored records first. Records with the same origin and the same values in
    all four fields share a `profile`.
    """
    exported = snapshot.withColumn("client_id", read_client_id("client_id"))
    combined = union_with_label({"stored": clients, "snapshot": exported}, "origin")
    address = F.array_join(
        _tokenize(F.concat_ws(" ", "address", "address_2", "city")), " "
    )
    values = {
        "name": [
            empty_to_null(
                F.array_join(F.sort_array(_tokenize(F.col("full_name"))), " ")
            )
        ],
        "email": [email_key(scrub("email_address"))],
        "phone": [phone_digits("phone_mobile"), phone_digits("phone_other")],
        "address": [F.when(has_content("address"), address)],
    }
    fields = [
        F.sort_array(F.array_distinct(F.array_compact(F.array(*values[f])))).alias(f)
        for f in FIELDS
    ]
    record_hash = F.shiftrightunsigned(F.xxhash64("record", *FIELDS), 1)
    id_columns = {
        "id": F.when(
            F.col("record.origin") == "stored", F.bitwise_not(record_hash)
        ).otherwise(record_hash),
        "profile": F.xxhash64("record.origin", *FIELDS),
    }
    records = (
        combined.select(F.struct(*_RECORD_COLUMNS).alias("record"), *fields)
        .distinct()
        .withColumns(id_columns)
    )
    records = materialized(records, "records")
    return materialized(records.join(_value_stats(records), "id"), "records")


def compare_candidates(records: DataFrame) -> DataFrame:
    """Pair each record with its fuzzy matches and the first record in each of its blocks, then compare each field."""
    single_field_pairs = records.select(
        "id",
        F.explode(F.array_distinct(F.map_values("holders")["first"])).alias("first"),
    )
    pairs = (
        single_field_pairs.union(_exact_match_candidates(records))
        .union(_fuzzy_match_candidates(records))
        .filter("first < id")
        .distinct()
    )

    # Join side `b` first: it is narrower, so it is cheaper to carry through the second shuffle.
    record_struct = F.struct("record", "profile", *FIELDS)
    right = records.select(F.col("id").alias("first"), record_struct.alias("b"))
    rarities = F.array(
        *[F.col("holders")[slot]["bits"] for slot in range(len(_SLOTS))]
    ).alias("rarities")
    joined = lookup_join(pairs, right, "first", "inner").join(
        records.select("id", record_struct.alias("a"), rarities), "id"
    )
    record_columns = F.col("a.record").alias("record"), F.col("b.record").alias(
        "partner"
    )
    profile_pair_key = F.xxhash64("a.profile", "b.profile").alias("profiles")
    features = *_comparison_outcomes(), _shared_rarity(), _own_rarity()
    return materialized(
        joined.select("id", "first", *record_columns, profile_pair_key, *features),
        "candidates",
    )


def fit_match_model(
    records: DataFrame, candidates: DataFrame, iterations: int = 100
) -> MatchModel:
    """Fit the model by expectation-maximization (EM) over the candidates' outcome pattern counts.

    Each pair of profiles is counted once, so heavily duplicated records cannot dominate the fit.
    """
    n_profiles = records.select("profile").distinct().count()
    log_u_probs = np.log2(
        _outcome_probabilities(
            *_count_outcome_patterns(_random_pairs(records, n_profiles))[:2]
        )
    )
    log_u_probs[:, EQUAL] = 0
    indicators, counts, rarity = _count_outcome_patterns(
        candidates.select(
            "profiles", *FIELDS, F.round("rarity").alias("rarity")
        ).distinct()
    )

    n_pairs = max(n_profiles * (n_profiles - 1) / 2, counts.sum())
    match_probs = (indicators[:, :, EQUAL].sum(axis=1) >= 2).astype(float)
    for _ in range(iterations):
        expected_matches = counts * match_probs
        prior = math.log2(
            (expected_matches.sum() + 0.5) / (n_pairs - expected_matches.sum() + 0.5)
        )
        weights = (
            np.log2(_outcome_probabilities(indicators, expected_matches)) - log_u_probs
        )
        match_probs = 1 / (
            1 + 2 ** -(prior + rarity + (indicators * weights).sum(axis=(1, 2)))
        )
    return MatchModel(
        prior, {field: [*row, 0.0] for field, row in zip(FIELDS, weights.tolist())}
    )


def best_matches(
    candidates: DataFrame, model: MatchModel, min_probability: float
) -> DataFrame:
    """Return each record's best earlier match that meets `min_probability`. Stored records precede exported ones."""
    probability = 1 / (1 + F.pow(2.0, -(model.weight() + model.prior)))
    match = F.struct(
        "record.*",
        *[
            F.col(f"partner.{column}").alias(f"match_{column}")
            for column in _RECORD_COLUMNS
        ],
        F.concat_ws(
            "+", *[F.when(F.col(field) == EQUAL, field) for field in FIELDS]
        ).alias("agreement"),
        model.weight().alias("match_weight"),
        probability.alias("probability"),
    )
    best = F.max_by(match, F.struct(model.preference(), F.bitwise_not("first"))).alias(
        "best"
    )
    return (
        candidates.filter(probability >= min_probability)
        .groupBy("id")
        .agg(best)
        .select("best.*")
    )


def _exact_match_candidates(records: DataFrame) -> DataFrame:
    """Return `(id, first)` pairs linking each record to the first record in each of its multi-field blocks.

    A block is skipped as redundant if all records sharing one of its values already agree on its other fields.
    """
    slots = range(len(_SLOTS))
    subsets = [
        [_field_bitmask(*subset), sum(1 << slot for slot in subset)]
        for size in range(2, len(FIELDS) + 1)
        for subset in combinations(slots, size)
        if _field_bitmask(*subset).bit_count() == size
    ]
    varying_fields = F.array(
        *[F.col("holders")[slot]["varied"] for slot in slots]
    ).alias("varied")
    record_subsets = records.select(
        "id", _slot_values().alias("texts"), varying_fields
    ).withColumn("subset", F.explode(F.lit(subsets)))
    field_mask = F.col("subset")[0]
    in_subset = [F.col("subset")[1].bitwiseAND(1 << slot) != 0 for slot in slots]
    split_conditions = [
        ~in_subset[slot] | (F.col("varied")[slot].bitwiseAND(field_mask) != 0)
        for slot in slots
    ]
    blocking_key = F.xxhash64(
        field_mask, *[F.when(in_subset[slot], F.col("texts")[slot]) for slot in slots]
    )
    members = record_subsets.filter(reduce(operator.and_, split_conditions)).select(
        "id", blocking_key.alias("group")
    )
    blocks = (
        members.groupBy("group")
        .agg(F.min("id").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(members, blocks, "group", "inner").select("id", "first")


def _fuzzy_match_candidates(records: DataFrame) -> DataFrame:
    """Return `(id, first)` for the earliest records with an exact match on one field and a fuzzy match on another."""
    slot_values = records.select("id", "holders", _slot_values().alias("texts"))
    slot_values = slot_values.select(
        "id", "texts", F.explode("holders").alias("equal", "known")
    )
    slot_pairs = slot_values.select("*", F.posexplode("texts").alias("other", "text"))
    field_bit = _field_bit("other")
    slot_pairs = slot_pairs.filter(
        F.isnotnull("text") & (F.col("known.varied").bitwiseAND(field_bit) != 0)
    )
    digits = F.when(
        field_bit != _field_bitmask(_SLOTS.index(("phone", 0))),
        _extract_digits(F.col("text")),
    )
    blocking_key = F.xxhash64(
        _field_bit("equal"), F.col("texts")[F.col("equal")], field_bit, digits
    )
    members = slot_pairs.select("id", blocking_key.alias("group"), "text")
    spellings = materialized(
        members.groupBy("group", "text").agg(F.min("id").alias("first")), "spellings"
    )

    fuzzy_matches = materialized(
        fuzzy_match_within_groups(spellings).filter(
            _is_fuzzy_match(F.col("text"), F.col("target"))
        ),
        "close",
    )
    members, spellings = (
        prefilter_by_key(df, fuzzy_matches, "group") for df in (members, spellings)
    )
    targets = lookup_join(
        fuzzy_matches,
        spellings.withColumnRenamed("text", "target"),
        ["group", "target"],
        "inner",
    )
    return lookup_join(members, targets, ["group", "text"], "inner").select(
        "id", "first"
    )


def _value_stats(records: DataFrame) -> DataFrame:
    """Return `(id, holders)`, where `holders` maps each slot index to stats on the records sharing that slot's value.

    The stats are `bits` (the value's log2 inverse frequency), `first` (the lowest record ID) and `varied` (a bitmask
    of the other fields on which those records may differ).

    Many versions of one client must not inflate a value's frequency, so it is estimated as the median distinct count
    of the other three fields among the records sharing the value. The population size is estimated similarly.
    """
    field_hashes = {
        field: F.xxhash64(
            F.coalesce(F.get(field, 0), F.xxhash64(*FIELDS).cast("string"))
        )
        for field in FIELDS
    }
    field_hashes["second_phone"] = F.xxhash64(F.get("phone", 1))
    distinct_counts = [
        F.count_distinct(column).alias(column) for column in field_hashes
    ]
    estimated_clients = F.sort_array(F.array(*FIELDS))[2]
    population = (
        records.withColumns(field_hashes)
        .agg(*distinct_counts)
        .select(estimated_clients)
        .first()[0]
    )

    keys = [
        F.when(F.size(field) > index, F.xxhash64(F.lit(field), F.get(field, index)))
        for field, index in _SLOTS
    ]
    slot_values = records.withColumns({**field_hashes, "values": F.array(*keys)})
    slot_values = slot_values.select(
        "id", *field_hashes, F.posexplode("values").alias("slot", "value")
    ).filter(F.isnotnull("value"))
    frequent, rare = split_by_frequency(slot_values, "value", identity="id")

    # A window needs only one shuffle, but would send all rows of a hot key to one task, so use it only for rare values.
    value_window = Window.partitionBy("value")
    window_counts = [
        F.size(F.collect_set(column).over(value_window)).alias(column)
        for column in field_hashes
    ]
    rare = rare.select(
        "value",
        "id",
        "slot",
        F.min("id").over(value_window).alias("first"),
        *window_counts,
    )
    frequent_stats = frequent.groupBy("value").agg(
        F.min("id").alias("first"), *distinct_counts
    )
    with_counts = rare.unionByName(
        lookup_join(
            frequent.select("value", "id", "slot"), frequent_stats, "value", "inner"
        )
    )

    count_columns = [field if index == 0 else "second_phone" for field, index in _SLOTS]
    flags = [
        F.when(F.col(column) > 1, _field_bitmask(slot)).otherwise(0)
        for slot, column in enumerate(count_columns)
    ]
    varying_fields = reduce(Column.bitwiseOR, flags).bitwiseAND(
        F.bitwise_not(_field_bit("slot"))
    )
    stats = F.struct(
        F.log2(population / estimated_clients).alias("bits"),
        "first",
        varying_fields.alias("varied"),
    )
    return with_counts.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", stats))).alias("holders")
    )


def _slot_values() -> Column:
    return F.array(*[F.get(field, index) for field, index in _SLOTS])


def _field_bitmask(*slots: int) -> int:
    """Return a bitmask with one bit set for each field covered by `slots`."""
    return sum({1 << FIELDS.index(_SLOTS[slot][0]) for slot in slots})


def _field_bit(slot_column: str) -> Column:
    return F.lit([_field_bitmask(slot) for slot in range(len(_SLOTS))])[
        F.col(slot_column)
    ]


def _rarities(field: str) -> list[Column]:
    return [
        F.col("rarities")[index]
        for index, slot in enumerate(_SLOTS)
        if slot[0] == field
    ]


def _shared_rarity() -> Column:
    shared_rarities = [
        F.when(
            F.array_contains(f"b.{field}", F.get(f"a.{field}", index)), rarity
        ).otherwise(0.0)
        for field in FIELDS
        for index, rarity in enumerate(_rarities(field))
    ]
    return sum(shared_rarities).alias("rarity")


def _own_rarity() -> Column:
    return F.struct(
        *[F.array_max(F.array(*_rarities(field))).alias(field) for field in FIELDS]
    ).alias("own_rarity")


def _comparison_outcomes() -> list[Column]:
    """Return the per-field comparison outcomes for records `a` and `b`.

    `CLOSE` allows one edit per six characters, up to two. Digits must match exactly, except in phone numbers.
    """

    def compare_field(field: str) -> Column:
        def is_close(left: Column, right: Column) -> Column:
            is_similar = _is_fuzzy_match(left, right)
            same_digits = _extract_digits(left) == _extract_digits(right)
            return is_similar if field == "phone" else is_similar & same_digits

        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        return (
            F.when(F.least(F.size(a), F.size(b)) == 0, MISSING)
            .when(F.arrays_overlap(a, b), EQUAL)
            .when(
                F.exists(
                    a, lambda left: F.exists(b, lambda right: is_close(left, right))
                ),
                CLOSE,
            )
            .otherwise(DIFFERENT)
        )

    return [compare_field(field).alias(field) for field in FIELDS]


def _is_fuzzy_match(left: Column, right: Column) -> Column:
    return F.levenshtein(left, right, MAX_EDITS).between(0, F.length(left) / 6)


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _random_pairs(records: DataFrame, n_profiles: int) -> DataFrame:
    """Return the comparison outcomes between each record and the previous one in a pseudorandom order."""
    window = Window.partitionBy(F.pmod("id", F.lit(n_profiles // 100 + 1))).orderBy(
        F.xxhash64("id")
    )
    pairs = records.select(
        F.struct(*FIELDS).alias("a"), F.lag(F.struct(*FIELDS)).over(window).alias("b")
    )
    return pairs.filter(F.isnotnull("b")).select(
        *_comparison_outcomes(), F.lit(0.0).alias("rarity")
    )


def _count_outcome_patterns(
    pairs: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct pattern's one-hot outcomes per field (all zeros if missing), count and rarity."""
    patterns = np.array(
        sorted(pairs.groupBy(*FIELDS, "rarity").count().collect())
    ).reshape(-1, len(FIELDS) + 2)
    return (
        patterns[:, : len(FIELDS), None] == np.arange(MISSING),
        patterns[:, -1],
        patterns[:, -2],
    )


def _outcome_probabilities(indicators: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate per-field outcome probabilities over pairs with both values present, smoothed to avoid 0 and 1."""
    totals = np.tensordot(counts, indicators, axes=1) + 0.5
    return totals / totals.sum(axis=1, keepdims=True)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{javaLetterOrDigit}+)"))
