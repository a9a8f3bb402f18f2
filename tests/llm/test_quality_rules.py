import random

from tallybook.llm import queries
from tallybook.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    POLICIES,
    RULES,
    FilterPolicy,
    rule_ablations,
    compare_policies,
    drop_rejected,
    filter_by_policy,
    evaluate_rules,
    rule_mask,
    write_rule_results,
)
from tallybook.llm.queries_sql import BASE_RULE_COUNTS
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    query_multiset,
    read_table_rows,
)

BASE_COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = generate_prose(1, 120)
# Synthetic test data: each text is clean prose modified to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, 49),
    "repeated_phrases": generate_prose(1, 30) + " " + generate_prose(1, 30),
    "many_symbols": CLEAN_TEXT + " ###" * 5,
    "shouting": CLEAN_TEXT.upper(),
    "repeated_lines": CLEAN_TEXT + "\nagain" * 3,
    "odd_word_length": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(
        f"{word}{i:03}" for i, word in enumerate(CLEAN_TEXT.split())
    ),
    "unpunctuated": CLEAN_TEXT.replace(".", ""),
    "abusive": CLEAN_TEXT + " Stupid, pathetic idiot!",
    "diluted_abuse": generate_prose(1, 400) + " Stupid, pathetic idiot!",
}


def test_rule_counts_match_sql_on_sample_data(spark, sample_dir):
    results_df = queries.quality_rule_results(spark, sample_dir)
    docs = queries.read_table(spark, sample_dir, "documents")
    assert collect_multiset(
        results_df.select(*BASE_COUNT_COLUMNS, "base_failed")
    ) == query_multiset(BASE_RULE_COUNTS, docs)

    results_by_id = {row.doc_id: row for row in results_df.collect()}
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    eligible_labels = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if not results_by_id[label["doc_id"]].base_failed
    ]
    correct = [
        results_by_id[label["doc_id"]].kept == (label["quality"] > label["toxic"])
        for label in eligible_labels
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_rule_counts_match_sql_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", "#", " ", " ", "\n", "\r", "\t", "\x1c", "😀"]
    random_rows = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for i in range(200)
    ]
    docs = documents(
        spark,
        make_edge_case_rows() + random_rows + [(99, "la " * 50_000)],
        clashing=True,
    )
    results_df = evaluate_rules(docs)
    assert collect_multiset(
        results_df.select(*BASE_COUNT_COLUMNS, ~BASE_POLICY.keeps(results_df.failures))
    ) == query_multiset(BASE_RULE_COUNTS, docs)


def test_each_rule_sets_its_own_failure_bit(spark):
    results_df = evaluate_rules(
        documents(spark, list(enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])))
    )
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    assert [row.failures for row in results_df.sort("doc_id").collect()] == [
        0,
        *map(rule_mask, RULES),
    ]


def test_detects_abusive_passage_in_long_document(spark):
    # Synthetic test data: long clean prose with insults at the given word positions.
    positions_per_doc = [
        (0, 1),
        (19_998, 19_999),
        (1050, 1249),
        range(700, 899),
        (1050, 1250),
        (5,),
        (),
    ]
    rows = []
    for doc_id, insult_positions in enumerate(positions_per_doc):
        words = [
            "Idiots!" if i in insult_positions else word
            for i, word in enumerate(generate_prose(doc_id, 20_000).split())
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    word + (" ", "\n", " \t\r\n")[i % 3] for i, word in enumerate(words)
                ),
            )
        )
    docs = documents(spark, rows)
    for insults in (["idiots"], ["idiot*"]):
        assert sorted(
            row.doc_id for row in filter_by_policy(docs, insults=insults).collect()
        ) == [4, 5, 6]
        results_df = evaluate_rules(docs, insults).sort("doc_id")
        assert [row.n_passage_insults for row in results_df.collect()] == [
            2,
            2,
            2,
            199,
            1,
            1,
            0,
        ]
    assert filter_by_policy(docs, POLICIES[2]).count() == len(rows)


def test_filter_preserves_all_columns(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    assert collect_multiset(filter_by_policy(docs)) == collect_multiset(
        docs.filter("n_chars > 200 AND NOT doc_id <=> 6")
    )
    assert filter_by_policy(documents(spark, [])).collect() == []


def test_filtering_by_stored_results_matches_reevaluation(spark, tmp_path):
    docs = documents(
        spark,
        make_edge_case_rows() + [(4, LOW_QUALITY_TEXTS["shouting"])],
        clashing=True,
    )
    results_df = write_rule_results(docs, str(tmp_path / "ledger"))
    for policy in (BASE_POLICY, CURRENT_POLICY):
        assert collect_multiset(
            drop_rejected(docs, results_df, policy)
        ) == collect_multiset(filter_by_policy(docs, policy))
    unseen_docs = documents(spark, [(1, "changed since")])
    assert collect_multiset(drop_rejected(unseen_docs, results_df)) == collect_multiset(
        unseen_docs
    )
    assert drop_rejected(documents(spark, []), results_df).collect() == []


def test_ablations_match_rerunning_policy_without_rule(spark, tmp_path):
    two_soft_failures = LOW_QUALITY_TEXTS["unpunctuated"] + "\nagain" * 3
    texts = [
        CLEAN_TEXT,
        *LOW_QUALITY_TEXTS.values(),
        two_soft_failures,
        LOW_QUALITY_TEXTS["too_short"].upper(),
    ]
    results_df = write_rule_results(
        documents(spark, list(enumerate(texts))), str(tmp_path / "ledger")
    )
    ablations = {row.rule: row for row in rule_ablations(results_df).collect()}
    assert (
        ablations["too_short"].docs_failing,
        ablations["too_short"].docs_regained,
    ) == (2, 1)
    for rule in ("too_short", "unpunctuated", "few_letters"):
        fatal, soft = (
            tuple(set(names) - {rule})
            for names in (CURRENT_POLICY.fatal, CURRENT_POLICY.soft)
        )
        changes_df = compare_policies(
            results_df, CURRENT_POLICY, FilterPolicy(fatal, soft, 1)
        ).filter("kept_before != kept_after")
        regained = [(row.n_docs, row.n_words) for row in changes_df.collect()] or [
            (0, 0)
        ]
        assert regained == [
            (ablations[rule].docs_regained, ablations[rule].words_regained)
        ]


def test_supports_custom_insult_list(spark):
    # The insult is a fictional word.
    docs = documents(
        spark,
        [(1, generate_prose(1, 80)), (2, generate_prose(2, 80) + " Grönk! grönk")],
    )
    for insults, expected_ids in [
        ((), [1, 2]),
        (["GRÖNK"], [1]),
        (["grö"], [1, 2]),
        (["grö*", "other*"], [1]),
    ]:
        assert (
            sorted(
                row.doc_id for row in filter_by_policy(docs, insults=insults).collect()
            )
            == expected_ids
        )
