from collections import Counter

import corpus_pipeline
from tallybook.llm import queries
from tallybook.llm.insults import (
    INSULTS,
    LexiconConfig,
    count_lexicon_matches,
    learn_insults,
)
from tallybook.llm.quality_rules import evaluate_rules, rule_mask
from tallybook.sources.local_rows import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose

# Synthetic data: the first ten texts contain an invented insult, and all texts share one benign word.
TEXTS = [
    (i, f"the {generate_prose(i, 60)}" + " Grönk! grönk" * (i < 10)) for i in range(100)
]
LABELS = [(i, int(i < 10)) for i in range(100)]


def make_labels_df(spark, rows):
    return create_local_df(
        spark,
        [(*row, "clashing") for row in rows],
        "doc_id long, toxic int, text string",
    )


def test_lexicon_matches_whole_words_and_stem_prefixes(spark):
    docs = documents(spark, [(1, "Ab ab!? abc\tABCD xab a.b a-b (b* 😀x ab.c\nab")])
    lexicons = [
        [],
        ["ab"],
        ["ab", "abcd"],
        ["abc*"],
        ["ab*", "abc"],
        ["a.b", "(b", "😀*"],
        ["", "*"],
    ]
    assert list(
        docs.select(
            *[count_lexicon_matches(docs.text, lexicon) for lexicon in lexicons]
        ).first()
    ) == [0, 3, 4, 2, 6, 3, 0]


def test_duplicated_toxic_text_does_not_add_benign_words_to_lexicon(spark):
    duplicates = [(i, f"{TEXTS[0][1]} copy{i}") for i in range(100, 130)]
    labels = make_labels_df(spark, LABELS + [(doc_id, 1) for doc_id, _ in duplicates])
    assert learn_insults(
        documents(spark, TEXTS + duplicates), labels, LexiconConfig(lift=10)
    ) == ["grönk", "grönk*"]


def test_learns_stem_from_rare_inflections(spark):
    inflected = [
        (doc_id, text.replace("rönk", f"rönk{doc_id}")) for doc_id, text in TEXTS
    ]
    assert learn_insults(
        documents(spark, inflected), make_labels_df(spark, LABELS)
    ) == ["grönk*"]


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_rows = [
        (doc_id and doc_id + 100, *rest) for doc_id, *rest in make_edge_case_rows()
    ]
    invalid_labels = [(107, 0), (107, 1), (None, 1), (103, None), (999, 1)]
    labels = make_labels_df(
        spark,
        [
            *LABELS,
            (101, 1),
            (102, 1),
            (104, 1),
            (104, 1),
            (105, 0),
            (106, 1),
            *invalid_labels,
        ],
    )
    assert learn_insults(
        documents(spark, TEXTS + edge_case_rows, clashing=True), labels
    ) == ["grönk", "grönk*"]


def test_lexicon_is_empty_without_enough_labels_per_class(spark):
    docs = documents(spark, TEXTS)
    labels = make_labels_df(spark, LABELS)
    for label_filter in ("toxic = 1", "toxic = 0", "doc_id < 20", "false"):
        assert learn_insults(docs, labels.filter(label_filter)) == []
    assert learn_insults(docs, labels, LexiconConfig(max_labelled=4)) == []
    assert learn_insults(documents(spark, []), labels) == []


def test_pipeline_drops_unlabelled_toxic_documents_when_labels_table_exists(
    spark, tmp_path
):
    docs = documents(spark, TEXTS)
    assert (
        corpus_pipeline.apply_quality_rules(spark, docs, str(tmp_path)).count() == 100
    )
    make_labels_df(spark, LABELS[2:]).write.parquet(str(tmp_path / "labels.parquet"))
    filtered_docs = corpus_pipeline.apply_quality_rules(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in filtered_docs.collect()) == list(range(10, 100))


def test_learned_lexicon_improves_held_out_recall_with_few_false_positives(
    spark, data_root
):
    docs, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    held_out = labels.filter("doc_id % 3 = 0")

    def count_flagged_by_label(lexicon):
        rule_results = evaluate_rules(docs.join(held_out, "doc_id"), lexicon).join(
            held_out, "doc_id"
        )
        return Counter(
            row.toxic
            for row in rule_results.collect()
            if row.failures & rule_mask("abusive")
        )

    baseline_counts = count_flagged_by_label(INSULTS)
    learned_counts = count_flagged_by_label(
        [*INSULTS, *learn_insults(docs, labels.filter("doc_id % 3 > 0"))]
    )
    assert learned_counts[1] >= 1.2 * baseline_counts[1]
    assert learned_counts[0] <= 0.002 * held_out.filter("toxic = 0").count()
