"""Tests for fuzzy matching against brute-force results and injected duplicates. All personal data is synthetic."""

import random
from itertools import combinations, product

import pytest

from tallybook.matching import linkage
from tallybook.matching.near_duplicates import (
    candidate_pairs,
    near_duplicate_names,
    index_normalized_names,
)
from tallybook.matching.spelling import find_nearest_known
from tallybook.queries import clients, sql_terms
from tallybook.sources.local_rows import create_local_df
from tests.support import (
    sort_rows,
    collect_sorted_rows,
    measure_shuffle_bytes,
    connect_duckdb,
    table,
)


def bounded_edit_distance(a: str, b: str, max_distance: int = 2) -> int:
    """Return the edit distance if it is at most `max_distance`, otherwise a value above that limit."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b:
        return len(a + b)
    if not max_distance:
        return 1
    return 1 + min(
        bounded_edit_distance(a[i:], b[j:], max_distance - 1)
        for i, j in ((1, 0), (0, 1), (1, 1))
    )


def brute_force_nearest(unknown, known):
    def find_nearest(name):
        distance, suggestion = min(
            (bounded_edit_distance(name.lower(), other.lower()), other)
            for other in known
        )
        return (name, suggestion, distance) if distance <= 2 else (name, None, None)

    return sort_rows(map(find_nearest, unknown))


def brute_force_similar_pairs(names):
    normalized = {
        name: " ".join(name.lower().split()) for name in sorted(set(names) - {None})
    }
    trigrams = {
        name: {text[i : i + 3] for i in range(len(text) - 2)}
        for name, text in normalized.items()
        if len(text) >= 3
    }
    scored = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    return {pair for pair in scored if pair[2] >= 0.8}


def read_distinct_names(data_dir, *tables):
    connection = connect_duckdb(data_dir)
    return {
        name
        for source in tables
        for (name,) in connection.sql(f"SELECT full_name FROM {source}").fetchall()
        if name
    }


def add_typo(rng, name, alphabet):
    position = rng.randrange(len(name) + 1)
    return (
        name[:position]
        + rng.choice(["", *alphabet])
        + name[position + rng.randrange(2) :]
    )


class TestSpelling:
    @pytest.mark.parametrize(
        "pattern_cost", [1e9, 0.01, 0], ids=["pairs", "mixed", "wildcards"]
    )
    def test_each_strategy_finds_nearest_name(self, spark, pattern_cost):
        rng, alphabet = random.Random(0), "abC\U0001f600"
        known = {
            "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 6, 7, 11, 13, 30])))
            for _ in range(150)
        }
        unknown = set()
        for name in sorted(known) * 4:
            for _ in range(rng.randrange(4)):
                name = add_typo(rng, name, alphabet)
            unknown.add(name.swapcase())
        unknown -= {"", *known}
        rows = [(name, name in known) for name in known | unknown]
        result_df = find_nearest_known(
            create_local_df(spark, rows, "full_name string, is_known boolean"),
            pattern_cost,
        )
        assert collect_sorted_rows(result_df) == brute_force_nearest(unknown, known)

    @pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
    def test_full_table_suggestions_match_brute_force(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        known = read_distinct_names(data_dir, "stored_clients", sql_terms.SNAPSHOT)
        unknown = (
            read_distinct_names(
                data_dir,
                *map(sql_terms.cleaned_names, ["estimate_export", "invoice_export"]),
            )
            - known
        )
        assert collect_sorted_rows(
            clients.orphan_name_suggestions(spark, data_dir)
        ) == brute_force_nearest(unknown, known)


class TestNearDuplicates:
    @staticmethod
    def assert_nearly_all(actual, expected):
        assert len(actual) == len(set(actual)) and set(actual) <= expected
        assert {pair for pair in expected if pair[2] == 1} <= set(actual)
        assert len(actual) >= 0.98 * len(expected) > 0

    @pytest.mark.parametrize("crowded_bucket", [10_000, 1], ids=["plain", "split"])
    def test_recall_on_short_names_and_large_cluster(self, spark, crowded_bucket):
        rng = random.Random(0)
        alphabet = "abcdefghijklmnop\U0001f600"
        words = [
            "".join(rng.choices(alphabet, k=length))
            for length in range(1, 25)
            for _ in "123"
        ]
        names = [word + suffix for word in words for suffix in ("", "x", "xy", "xyz")]
        names += [f"Harbour View Property Group {number}" for number in range(150)]
        names += [None, "", "Al", "AL", "aaa", "AAAA"]
        names += map("".join, product(["ann", "ANN"], [" ", "\xa0 "], ["lee", "Lee\n"]))
        stored_df = table(
            spark, "stored_clients", [{"full_name": name} for name in names * 2]
        )
        self.assert_nearly_all(
            collect_sorted_rows(near_duplicate_names(stored_df, crowded_bucket)),
            brute_force_similar_pairs(names),
        )

    def test_name_cluster_yields_each_candidate_pair_once(self, spark):
        names = [
            f"harbour view property group, unit {number}"
            for number in range(1000, 1600)
        ]
        indexed_df = index_normalized_names(
            create_local_df(spark, zip(names, names), "full_name string, form string")
        )
        assert (
            0.98
            <= candidate_pairs(indexed_df).count()
            / len(brute_force_similar_pairs(names))
            <= 1.1
        )

    def test_shuffle_size_is_bounded_for_unrelated_names(
        self, spark, as_if_large, tmp_path
    ):
        # Synthetic data: random names, plus a suffixed near-duplicate for ten of them.
        rng = random.Random(0)
        names = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20))
            for _ in range(5000)
        ]
        pairs = sorted((name, name + "s") for name in names[:10])
        stored_df = create_local_df(
            spark, zip(names + [variant for _, variant in pairs]), "full_name string"
        )

        def run_matching():
            assert (
                collect_sorted_rows(near_duplicate_names(stored_df), "name_a", "name_b")
                == pairs
            )

        assert (
            0 < measure_shuffle_bytes(spark, tmp_path, run_matching) / len(names) < 1600
        )

    def test_recall_on_full_table(self, spark, sample_dir):
        expected = brute_force_similar_pairs(
            read_distinct_names(sample_dir, "stored_clients")
        )
        self.assert_nearly_all(
            collect_sorted_rows(clients.near_duplicate_client_names(spark, sample_dir)),
            expected,
        )


class TestLinkage:
    @pytest.fixture(scope="class")
    @staticmethod
    def links(spark):
        """Return linkage results for 600 stored clients, half re-exported with changes, plus edge cases.

        The client ID serves as the ground truth.
        """
        rng = random.Random(0)

        def generate_person():
            number = rng.randrange(10**7)
            return {
                "full_name": f"{'abcdefghijklmnopqrstuvwxyz'[rng.randrange(26)]}el Z{'o' * rng.randrange(40)}n",
                "email_address": rng.choice(
                    [f"p{number}@x.example"] * 4 + [None, "noemail@x.example"]
                ),
                "phone_mobile": rng.choice(
                    [f"155{number:07d}"] * 4 + [None, "000-000-0000"]
                ),
                "address": f"{rng.randrange(3000)} Elm St",
            }

        stored_rows = [
            generate_person() | {"client_id": number} for number in range(600)
        ]
        exported_rows = [
            person
            | dict([rng.choice(list(generate_person().items()))])
            | {"client_id": str(person["client_id"])}
            for person in stored_rows[:300]
        ]
        exported_rows = [
            person | {"full_name": ", ".join(person["full_name"].upper().split()[::-1])}
            for person in exported_rows
        ]
        for client_id, n_versions in ((1021, 21), (1500, 500)):
            contact = {
                "email_address": f"c{client_id}@x.example",
                "phone_mobile": f"166000{client_id}",
            }
            person = contact | {
                "full_name": f"Group {client_id}",
                "client_id": str(client_id),
            }
            exported_rows += [
                person | {"address": f"{number} Oak Rd"} for number in range(n_versions)
            ]
        edge_cases = [
            (2001, "Ida Quill", "177 000 0001", "177 000 0002"),
            (2001, "Ida Quill", "177 000 0003", "177 000 0002"),
            (2003, "Amy Lee", "000-000-0000", None),
            (2004, "May Lee", "000-000-0000", None),
        ]
        stored_rows += [
            dict(zip(("client_id", "full_name", "phone_mobile", "phone_other"), row))
            for row in edge_cases
        ]
        snapshot_df = table(spark, "client_export", [*exported_rows, {}])
        return linkage.find_likely_duplicates(
            snapshot_df, table(spark, "stored_clients", stored_rows)
        ).collect()

    def test_finds_injected_duplicates(self, links):
        true_matches = [
            link for link in links if link.client_id == link.match_client_id
        ]
        assert (
            len(
                [
                    link
                    for link in true_matches
                    if link.client_id < 600 and link.match_origin == "stored"
                ]
            )
            >= 0.9 * 300
        )
        assert len(links) - len(true_matches) <= 0.02 * 300

    def test_links_all_versions_regardless_of_cluster_size(self, links):
        linked_ids = [
            link.client_id for link in links if link.client_id == link.match_client_id
        ]
        assert (linked_ids.count(1021), linked_ids.count(1500)) == (20, 499)

    def test_matches_on_either_phone_and_tolerates_missing_fields(self, links):
        assert [link.agreement for link in links if link.client_id == 2001] == [
            "name+phone"
        ]

    def test_does_not_link_on_placeholder_phone_and_anagram_name(self, links):
        assert not [
            link
            for link in links
            if {link.client_id, link.match_client_id} & {2003, 2004}
        ]

    def test_classifies_fields_as_equal_close_different_or_missing(self, spark):
        rows = [
            ("Carol Diaz", "Unit 12"),
            ("DIAZ, Carol", "Unit 21"),
            ("Carol Dias", None),
            ("Carlo Diaz", "Unyt 12"),
        ]
        first, *others = [
            {"full_name": name, "address": addr, "email_address": "c@x.example"}
            for name, addr in rows
        ]
        snapshot_df = table(spark, "client_export", others)
        stored_df = table(spark, "stored_clients", [first])
        records_df = linkage.prepare_records(snapshot_df, stored_df)
        assert collect_sorted_rows(
            linkage.compare_candidates(records_df), "record.row_pos", "name", "address"
        ) == [
            (1, linkage.EQUAL, linkage.DIFFERENT),
            (1, linkage.CLOSE, linkage.MISSING),
            (2, linkage.CLOSE, linkage.MISSING),
            (3, linkage.DIFFERENT, linkage.CLOSE),
        ]

    @pytest.mark.parametrize("n_strangers", [1, 200])
    def test_pairs_similar_names_when_unrelated_clients_share_phone(
        self, spark, n_strangers
    ):
        # Synthetic data: unrelated clients and three spellings of one client's name, all sharing a phone number.
        rng = random.Random(0)
        unrelated = [
            "".join(rng.choices("abcdefghijklmnop", k=14)) for _ in range(n_strangers)
        ]
        spellings = [
            "Marianne Thistlewood",
            "Mairanne Thistlewood",
            "Marianne Thistlewoodes",
        ]
        stored_rows, exported_rows = (
            [{"full_name": name, "phone_mobile": "202-555-0143"} for name in names]
            for names in (unrelated, spellings)
        )
        snapshot_df = table(spark, "client_export", exported_rows)
        records_df = linkage.prepare_records(
            snapshot_df, table(spark, "stored_clients", stored_rows)
        )
        close_pairs = (
            linkage.compare_candidates(records_df)
            .filter(f"name = {linkage.CLOSE}")
            .collect()
        )
        actual = sorted(
            sorted(
                spellings.index(side.full_name) for side in (row.record, row.partner)
            )
            for row in close_pairs
        )
        assert actual == [[0, 1], [0, 2]]

    def test_prefers_exact_match_over_misspelled_duplicate(self, spark):
        names = ["Marianne Thistlewood", "Mairanne Thistlewood"]
        correct_row, misspelled_row = (
            {"full_name": name, "email_address": "m@x.example"} for name in names
        )
        snapshot_df = table(
            spark, "client_export", [misspelled_row] * 10 + [correct_row] * 10
        )
        records_df = linkage.prepare_records(
            snapshot_df, table(spark, "stored_clients", [correct_row])
        )
        candidates_df = linkage.compare_candidates(records_df)
        assert names[1] in {
            row.partner.full_name
            for row in candidates_df.collect()
            if row.record.full_name == names[0]
        }
        model = linkage.MatchModel(
            0.0, dict.fromkeys(linkage.FIELDS, [1.0, 10.0, -5.0, 0.0])
        )
        links = linkage.best_matches(candidates_df, model, 0.5).collect()
        assert [link.match_origin for link in links if link.full_name == names[0]] == [
            "stored"
        ] * 10

    def test_shuffle_size_is_bounded_for_unchanged_clients(
        self, spark, as_if_large, tmp_path
    ):
        # Synthetic data: clients with random names, identical in the stored table and the export.
        rng = random.Random(0)
        names = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12))
            for _ in range(2000)
        ]
        rows = [
            {
                "full_name": name,
                "email_address": f"{name}@x.example",
                "phone_mobile": f"155{n:07d}",
                "address": name,
            }
            for n, name in enumerate(names)
        ]
        snapshot_df = table(spark, "client_export", rows)
        stored_df = table(spark, "stored_clients", rows)

        def run_linkage():
            links_df = linkage.find_likely_duplicates(snapshot_df, stored_df)
            assert collect_sorted_rows(
                links_df, "full_name", "match_full_name"
            ) == sorted(zip(names, names))

        assert (
            0
            < measure_shuffle_bytes(spark, tmp_path, run_linkage) / (2 * len(rows))
            < 2000
        )

    def test_pairs_each_record_with_first_exact_match_on_every_field_subset(
        self, spark
    ):
        # Synthetic data: low-cardinality fields, each heavily skewed toward its first value.
        rng = random.Random(0)
        formats = {
            "full_name": "N{}",
            "email_address": "e{}@x.example",
            "address": "{} Elm St",
        }
        formats |= dict.fromkeys(
            ["phone_mobile", "phone_other"], "1{0:03d}{0:03d}{0:03d}"
        )
        stored_rows = [
            {
                column: template.format(rng.choice([0, rng.randrange(400)]))
                for column, template in formats.items()
            }
            for _ in range(1000)
        ]
        exported_rows = [
            row | {rng.choice(list(formats)): None} for row in stored_rows[:500]
        ]
        snapshot_df = table(spark, "client_export", exported_rows)
        stored_df = table(spark, "stored_clients", stored_rows)
        records_df = linkage.prepare_records(snapshot_df, stored_df)

        first_id_by_key, expected = {}, set()
        for record in sorted(records_df.collect(), key=lambda record: record.id):
            for blocking_key in filter(
                any, product(*[[None, *record[field]] for field in linkage.FIELDS])
            ):
                if first_id_by_key.setdefault(blocking_key, record.id) != record.id:
                    expected.add((record.id, first_id_by_key[blocking_key]))
        assert expected <= set(
            collect_sorted_rows(linkage.compare_candidates(records_df), "id", "first")
        )

    def test_links_most_exported_clients_to_their_stored_records(
        self, spark, sample_dir
    ):
        """The client ID is not a model feature, so it can serve as the ground truth."""
        links = (
            clients.learned_client_matching(spark, sample_dir)
            .filter("origin = 'snapshot'")
            .collect()
        )
        count_query = f"SELECT count(*) FROM {sql_terms.versions()} SEMI JOIN stored_clients USING (client_id)"
        [(expected,)] = connect_duckdb(sample_dir).sql(count_query).fetchall()
        assert all(0.5 <= link.probability <= 1 for link in links)
        assert (
            sum(
                link.client_id == link.match_client_id
                for link in links
                if link.client_id
            )
            >= 0.9 * expected
        )
