import random
from collections import Counter

from pyspark.sql import functions as F

from tallybook.llm import line_dedup, queries
from tallybook.llm.line_dedup import ChunkingConfig, chunk_spans, remove_repeated_chunks
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
    split_words,
)


def lines(seed, count):
    return [generate_prose(f"{seed}-{i}", 8) for i in range(count)]


def collect_chunk_ranges(docs, config=ChunkingConfig()):
    rows = docs.select("doc_id", chunk_spans(F.split("text", "\n"), config)).collect()
    return {
        doc_id: [range(s >> 32, (s >> 32) + (s & 0xFFFFFFFF)) for s in spans]
        for doc_id, spans in rows
    }


def find_shortest_passages(doc_lines):
    word_counts = [len(split_words(line)) for line in doc_lines]
    passages = set()
    for i in range(len(doc_lines)):
        forward = (range(i, end) for end in range(i + 1, len(doc_lines) + 1))
        backward = (range(start, i + 1) for start in range(i, -1, -1))
        for spans in (forward, backward):
            passages.add(
                next(
                    (
                        span
                        for span in spans
                        if sum(word_counts[span.start : span.stop]) > 50
                    ),
                    None,
                )
            )
    return passages - {None}


def test_chunks_cover_text_with_shift_invariant_boundaries(spark):
    passage = lines("passage", 60)
    texts = {
        shift: lines(shift, shift) + passage + lines(-shift, 3) for shift in range(8)
    }
    interior_starts = []
    docs = documents(spark, [(k, "\n".join(v)) for k, v in texts.items()])
    for shift, spans in collect_chunk_ranges(docs).items():
        passages = find_shortest_passages(texts[shift])
        n_chunks = 1 + [chunk.stop for chunk in spans].index(len(texts[shift]))
        chunks = spans[:n_chunks]
        assert set(spans[n_chunks:]) == passages - set(chunks)
        assert [i for chunk in chunks for i in chunk] == list(range(len(texts[shift])))
        assert min(map(len, chunks)) >= 2
        interior_starts.append(
            [chunk.start - shift for chunk in chunks if 3 <= chunk.start - shift <= 60]
        )
    assert len(interior_starts[0]) > 8 and all(
        starts == interior_starts[0] for starts in interior_starts
    )


def test_deduplication_matches_sequential_reference(spark, as_if_large):
    rng = random.Random(0)
    parts = [lines(i, rng.randint(1, 12)) for i in range(25)] + [
        [generate_prose("long", 70)],
        ["", "", ""],
    ]
    texts = {
        i: sum(rng.choices(parts, k=rng.randint(1, 4)), lines(f"own{i}", i % 3))
        for i in range(150)
    }
    docs = documents(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in texts.items()]
    )

    seen, expected = set(), {}
    for doc_id, chunks in sorted(collect_chunk_ranges(docs).items()):
        removed_indices = set()
        for chunk in chunks:
            content = "\n".join(texts[doc_id][i] for i in chunk).encode()
            if content in seen and len(content) >= 50:
                removed_indices.update(chunk)
            seen.add(content)
        expected[doc_id] = "\n".join(
            line for i, line in enumerate(texts[doc_id]) if i not in removed_indices
        )

    assert (
        dict(
            remove_repeated_chunks(docs.repartition(5))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )
    retained_lines = {line for text in expected.values() for line in text.split("\n")}
    assert retained_lines == {line for text in texts.values() for line in text}


def test_removes_entire_duplicate_passage_regardless_of_context(spark):
    layouts = [
        (51,),
        (26, 25),
        (1, 50),
        (50, 1),
        (3, 70, 2),
        (17, 17, 17),
        (9,) * 6,
        (12,) * 20,
        (5, 40, 60, 9, 30, 4),
    ]
    rows, expected = [], []
    for words_per_line in layouts:
        passage = [
            generate_prose(f"{words_per_line}-{i}", n_words)
            for i, n_words in enumerate(words_per_line)
        ]
        for copy_index in range(5):
            before = [generate_prose(f"before{len(rows)}", 30)] * (copy_index % 2)
            after = lines(f"after{len(rows)}", copy_index + 1)
            expected.append(
                (len(rows), "\n".join(before + ([] if copy_index else passage) + after))
            )
            rows.append((len(rows), "\n".join(before + passage + after)))
    assert collect_multiset(
        remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
    ) == Counter(expected)


def test_removes_duplicate_passage_of_short_lines_regardless_of_line_count(spark):
    layouts = [
        (8,) * 7,
        (6,) * 10,
        (8,) * 20,
        (1,) * 51,
        (1, 0, 0) * 50 + (1,),
        (25, *(0,) * 300, 26),
    ]
    rows, expected = [], []
    for words_per_line in layouts:
        passage = [
            generate_prose(f"{words_per_line}-{i}", n_words)
            for i, n_words in enumerate(words_per_line)
        ]
        for copy_index in range(12):
            before = lines(f"before{len(rows)}", copy_index % 4)
            after = lines(f"after{len(rows)}", copy_index % 3)
            expected.append(
                (len(rows), "\n".join(before + ([] if copy_index else passage) + after))
            )
            rows.append((len(rows), "\n".join(before + passage + after)))
    assert collect_multiset(
        remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
    ) == Counter(expected)


def test_passage_spans_match_brute_force(spark):
    rng = random.Random(0)
    word_counts = [[0], [0, 0, 1], [0, 1, 2, 8], [0, 3, 25, 50, 51, 52, 200]]
    texts = [
        [
            generate_prose(n, n)
            for n in rng.choices(word_counts[i % 4], k=rng.randint(1, 200))
        ]
        for i in range(40)
    ]
    docs = documents(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    )
    base_chunks = collect_chunk_ranges(docs, ChunkingConfig(passage_words=None))
    for doc_id, chunks in collect_chunk_ranges(docs).items():
        assert set(chunks) == set(base_chunks[doc_id]) | find_shortest_passages(
            texts[doc_id]
        )


def test_preserves_common_line_between_distinct_paragraphs(spark):
    rows = [
        (
            i,
            "\n".join(
                [
                    generate_prose(i, 45),
                    generate_prose("common", 50),
                    generate_prose(-i - 0.5, 70),
                ]
            ),
        )
        for i in range(20)
    ]
    assert collect_multiset(
        remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
    ) == Counter(rows)


def test_hash_collision_does_not_remove_distinct_chunks(spark, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(
        line_dedup.F,
        "xxhash64",
        lambda *cols: (
            original_hash(*cols) if len(cols) > 1 else original_hash(*cols) % 2
        ),
    )
    rows = [(i, "\n".join(lines(i, 9))) for i in range(20)]
    actual = remove_repeated_chunks(documents(spark, rows + [(20, rows[0][1])])).select(
        "doc_id", "text"
    )
    assert sorted(map(tuple, actual.collect())) == rows + [(20, "")]


def test_edge_case_rows_without_duplicate_chunks_are_unchanged(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    assert collect_multiset(remove_repeated_chunks(docs)) == collect_multiset(docs)
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_keeps_one_copy_of_each_long_line_in_sample_data(spark, sample_dir):
    def count_long_lines(rows):
        return Counter(
            line
            for row in rows
            for line in row["text"].split("\n")
            if len(split_words(line)) > 50
        )

    before = read_table_rows(sample_dir, "documents")
    after = queries.deduplicated_texts(spark, sample_dir).collect()
    assert count_long_lines(after) == dict.fromkeys(count_long_lines(before), 1)
    assert {r.doc_id: len(r.text) + r.removed_chars for r in after} == {
        r["doc_id"]: len(r["text"]) for r in before
    }
