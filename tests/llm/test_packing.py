import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybook.llm import queries
from tallybook.llm.packing import Piece, pack_best_fit, pack_documents, sequence_pieces
from tallybook.llm.tokens import Encoder
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows

FRAGMENTS = [*"    \n\n\t\r\x1c\x85\xa0aZé😀字7.'", "'s", "the", "<|endoftext|>"]


@cache
def encoders(name="byte_bpe_50k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def assert_token_ids_match(name, texts):
    tokenizer, encoder = encoders(name)
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def check_document_splits(pieces, rows):
    """Check the packed pieces against a reference split of each document and return the sequence count."""
    expected, sequences = Counter(), defaultdict(list)
    for doc_id, text, *_ in rows:
        ids = np.array(
            encoders()[0].encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        ends = list(range(len(ids), 0, -1024))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(ids[start:end].tobytes()),
            ] += 1
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 1024
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_encoding_distinct_words_matches_full_text_tokenization(name, texts):
    assert_token_ids_match(name, texts)


def test_rank_based_bpe_matches_merge_list():
    rng, tokenizer = random.Random(0), encoders()[0]
    concatenated_tokens = [
        tokenizer.decode(rng.sample(range(50_000), 3)) for _ in range(5000)
    ]
    assert_token_ids_match(
        "byte_bpe_50k.json",
        concatenated_tokens
        + [f"a{chr(code)}1 {chr(code)} {chr(code)}." for code in range(0x2100)],
    )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_linear_scan(limit):
    lengths = random.Random(limit).choices(range(1, 101), k=2000)
    open_loads, closed_loads = [], []
    for length in lengths:
        best_load = max(
            (load for load in open_loads if load + length <= 100), default=0
        )
        if best_load:
            open_loads.remove(best_load)
        open_loads = sorted([*open_loads, best_load + length])
        if open_loads[-1] == 100 or len(open_loads) > limit:
            closed_loads.append(open_loads.pop())
    bins = pack_best_fit(
        (Piece(0, 0, 0, length, b"") for length in lengths), 100, limit, look_ahead=1
    )
    assert [
        sum(piece.length for piece in pieces) for pieces in bins
    ] == closed_loads + open_loads[::-1]


def test_packs_sample_data_with_low_padding_overhead(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    n_sequences = check_document_splits(
        pieces,
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ],
    )
    assert n_sequences <= 1.015 * sum(piece.length for piece in pieces) / 1024


def test_handles_edge_case_rows_and_boundary_lengths(spark):
    rows = make_edge_case_rows() + [
        (size, " a" * (size - 1)) for size in (1023, 1024, 1025, 2048)
    ]
    for input_rows in (rows, []):
        sequences = pack_documents(
            documents(spark, input_rows, clashing=True),
            queries.tokenizer_file(),
            end_id=2,
        )
        check_document_splits(sequence_pieces(sequences).collect(), input_rows)
