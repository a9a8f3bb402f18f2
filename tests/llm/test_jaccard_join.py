import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import pigeonhole, queries
from tallybook.llm.jaccard_join import (
    ChunkSize,
    keep_one_per_group,
    link_counts,
    near_duplicate_groups,
)
from tallybook.llm.parity_sketch import SimilarityConfig, folded_sketch
from tallybook.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    query_multiset,
)


def make_numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_similar_pairs(shingle_sets):
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            yield left, right


def brute_force_clusters(rows):
    shingle_sets, clusters = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for left, right in find_similar_pairs(shingle_sets):
        clusters = [
            clusters[left] if cluster == clusters[right] else cluster
            for cluster in clusters
        ]
    ids_by_cluster = {
        cluster: [
            row[0]
            for row, row_cluster in zip(rows, clusters)
            if row_cluster == cluster and row[0] is not None
        ]
        for cluster in set(clusters)
    }
    return Counter(
        (row[0], len(shingle_set), min(ids_by_cluster[cluster], default=None))
        for row, shingle_set, cluster in zip(rows, shingle_sets, clusters)
    )


def make_edge_case_corpus():
    rng = random.Random(0)
    texts = [
        apply_random_edits(
            generate_prose("heap", 120), rng.choice([0, 1, 1, 2, 3, 5]), rng
        )
        for _ in range(150)
    ]
    texts += [
        generate_prose("boilerplate", 60) + " " + generate_prose(i, rng.randint(3, 25))
        for i in range(80)
    ]
    texts += [
        make_numbered_words(8 * step, 8 * step + 100, "chain") for step in range(25)
    ]
    for size in (4, 8, 12, 60, 136, 204):
        texts += [
            make_numbered_words(0, size + 4, f"at{size}-"),
            make_numbered_words(0, size * 5 // 4 + 4, f"at{size}-"),
        ]
        texts += [
            make_numbered_words(0, size + 4, f"under{size}-"),
            make_numbered_words(0, size * 5 // 4 + 5, f"under{size}-"),
        ]
    texts += [
        "one",
        "ONE\n",
        "one two",
        "two one",
        "É",
        "é",
        "la " * 30,
        "la " * 5,
        "la " * 4,
        "",
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 500), st.floats(0, 1), st.sampled_from([50, 80, 90, 100]))
def test_similar_sets_share_a_segment_after_dropping_spare_segments(
    overlap, left_fraction, percent
):
    similarity = SimilarityConfig(words=1, percent=percent)
    n_differing = overlap * (100 - percent) // percent
    n_left_only = round(n_differing * left_fraction)
    left, right = (
        similarity.shingles(make_numbered_words(*bounds))
        for bounds in (
            (-n_left_only, overlap),
            (0, overlap + n_differing - n_left_only),
        )
    )
    assert (
        np.bitwise_count(folded_sketch(left, 256) ^ folded_sketch(right, 256)).sum()
        <= n_differing
    )
    assert any(
        len(set(a["segments"]) & set(b["segments"])) > max(a["spare"], b["spare"])
        and 0 in (a["below"], b["below"])
        for a in similarity.band_segments(left)
        for b in similarity.band_segments(right)
    )


def test_near_duplicates_match_sql_reference_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    assert collect_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == query_multiset(NEAR_DUPLICATE_GROUPS, docs)


@pytest.mark.parametrize(
    "chunk, probe", [(ChunkSize(), 0.01), (ChunkSize(documents=12), 0.5)]
)
def test_dense_clusters_chains_and_threshold_cases_match_brute_force(
    spark, as_if_large, monkeypatch, chunk, probe
):
    monkeypatch.setattr(pigeonhole, "PROBE_FRACTION", probe)
    rows = make_edge_case_corpus()
    assert collect_multiset(
        near_duplicate_groups(documents(spark, rows), chunk=chunk)
    ) == brute_force_clusters(rows)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (9, generate_prose("z", 61), "b"),
        (-3, make_edge_case_rows()[8][1] + " more", "a"),
    ]
    docs = documents(spark, rows, clashing=True)
    assert collect_multiset(near_duplicate_groups(docs)) == brute_force_clusters(rows)
    is_duplicate = "doc_id <=> 5 OR doc_id IS NULL AND text IS NOT NULL"
    assert collect_multiset(keep_one_per_group(docs)) == collect_multiset(
        docs.filter(f"NOT ({is_duplicate})").distinct()
    )


def test_counts_each_similar_pair_once(spark):
    rows = make_edge_case_corpus() + make_edge_case_rows()
    shingle_sets = [shingles(row[1]) for row in rows]
    degrees = Counter(
        node for pair in find_similar_pairs(shingle_sets) for node in pair
    )
    actual = link_counts(
        documents(spark, rows, clashing=True), chunk=ChunkSize(documents=30)
    )
    assert collect_multiset(actual) == Counter(
        (row[0], len(shingle_sets[i]), degrees[i]) for i, row in enumerate(rows)
    )


@pytest.mark.parametrize("operator", [keep_one_per_group, link_counts])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
