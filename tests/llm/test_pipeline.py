from collections import Counter

import corpus_pipeline
from tallybook.scale.scratch import materialized
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from tests.llm.test_packing import check_document_splits


def test_each_stage_consumes_previous_stage_output(spark):
    passage = generate_prose("passage", 60)
    texts_by_id = {
        10: generate_prose(10, 200),
        11: generate_prose(10, 200),
        12: generate_prose(10, 200) + " extra",
        13: generate_prose(13, 80).upper(),
        14: generate_prose(14, 55) + "\n" + passage,
        15: passage + "\n" + generate_prose(15, 55),
    }
    docs = documents(
        spark, make_edge_case_rows() + list(texts_by_id.items()), clashing=True
    )
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialized(stage(spark, docs, "unused"), name)
        results[name] = docs.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in results.items()}

    assert ids["quality_rules"] == Counter([4, 4, 4, None, 5, 10, 11, 12, 14, 15])
    assert ids["line_dedup"] == ids["quality_rules"] - Counter([11])
    [deduplicated_row] = [row for row in results["line_dedup"] if row.doc_id == 15]
    assert (deduplicated_row.text, deduplicated_row.n_chars) == (
        generate_prose(15, 55),
        len(generate_prose(15, 55)),
    )
    assert ids["near_duplicates"] == ids["line_dedup"] - Counter([4, 12])
    assert (
        set(results["source_mix"]) <= set(results["near_duplicates"])
        and ids["source_mix"][10] == 3
    )
    check_document_splits(results["packing"], results["source_mix"])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
