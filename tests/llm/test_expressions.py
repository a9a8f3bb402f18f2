from tallybook.llm.expressions import row_hash, row_key
from tallybook.llm.jaccard_join import keep_one_per_group
from tallybook.llm.quality_rules import drop_rejected, evaluate_rules
from tests.llm.corpus import collect_multiset, documents, make_edge_case_rows

# Synthetic rows: the second ID is chosen so that both rows have the same 64-bit hash.
HASH_COLLISION_ROWS = [(1, "one text"), (2990041898714825273, "unlinked")]


def test_row_key_is_unique_per_id_and_text(spark):
    rows = (
        [row[:2] for row in make_edge_case_rows()]
        + HASH_COLLISION_ROWS
        + [(0, None), (-1, None), (256, None)]
    )
    assert documents(spark, rows).select(row_key()).distinct().count() == len(set(rows))


def test_hash_collision_does_not_drop_documents(spark):
    docs = documents(spark, HASH_COLLISION_ROWS)
    assert docs.select(row_hash()).distinct().count() == 1
    assert collect_multiset(keep_one_per_group(docs)) == collect_multiset(docs)
    assert collect_multiset(
        drop_rejected(docs, evaluate_rules(docs.filter("doc_id = 1")))
    ) == collect_multiset(docs.filter("doc_id > 1"))
