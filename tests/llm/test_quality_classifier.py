from statistics import mean

from tallybook.llm import queries
from tallybook.llm.quality_classifier import (
    CoTrainingConfig,
    classify_quality,
    co_train,
    document_features,
)
from tallybook.sources.local_rows import create_local_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    scores = classify_quality(
        queries.read_table(spark, sample_dir, "documents"),
        labels.filter("doc_id % 3 > 0"),
    )
    held_out = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert mean(row.kept for row in held_out if row.quality) >= 0.95
    assert mean(row.kept for row in held_out if not row.quality) <= 0.15
    assert mean((row.score - row.quality) ** 2 for row in held_out) < 0.03


def test_metadata_pseudo_labels_improve_content_view_on_unlabelled_spam(spark):
    # Synthetic data: one source contains two types of spam, and only the first type is labelled.
    def make_text(doc_id):
        noise_chars = "#$" if doc_id < 200 else "79"
        return generate_prose(doc_id, 100).translate(
            str.maketrans("ae", noise_chars if doc_id % 2 else "ae")
        )

    features = document_features(
        documents(
            spark, [(i, make_text(i), "farm" if i % 2 else "news") for i in range(600)]
        )
    )
    labels = make_labels_df(spark, [(i, 1 - i % 2) for i in range(200)])

    def score_unlabelled_spam(model):
        unlabelled_spam = features.filter("doc_id > 200 AND doc_id % 2 = 1")
        return mean(row.content_score for row in model.score(unlabelled_spam).collect())

    configs = [
        CoTrainingConfig(rounds=rounds, examples_per_round=200) for rounds in (0, 2)
    ]
    baseline_model, co_trained_model = (
        co_train(features, labels, training=config) for config in configs
    )
    assert min(co_trained_model.pseudo_labels.values()) > 0
    assert score_unlabelled_spam(co_trained_model) < min(
        0.05, score_unlabelled_spam(baseline_model) / 2
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    invalid_labels = [(7, 0), (7, 1), (None, 1), (3, None), (99, 0)]
    labels = make_labels_df(
        spark, [(1, 0), (4, 1), (4, 1), (5, 1), (6, 0), *invalid_labels]
    )
    scores = classify_quality(
        docs, labels, training=CoTrainingConfig(max_labelled=4, rounds=1)
    )
    assert collect_multiset(
        scores.filter("score BETWEEN 0 AND 1").select("doc_id")
    ) == collect_multiset(docs.select("doc_id"))
    assert scores.filter("doc_id = 4").distinct().count() == 2


def test_handles_no_labels_single_class_and_empty_input(spark):
    docs = documents(spark, [(1, generate_prose(1, 60)), (2, generate_prose(2, 70))])
    assert collect_multiset(
        classify_quality(docs, make_labels_df(spark, [])).select("score", "kept")
    ) == {(0.5, True): 2}
    assert collect_multiset(
        classify_quality(docs, make_labels_df(spark, [(1, 0)])).select("kept")
    ) == {(False,): 2}
    assert (
        classify_quality(
            documents(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
