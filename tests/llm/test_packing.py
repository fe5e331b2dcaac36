import math
import random
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendloom.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from spendloom.llm.tokenizing import tokenize_documents
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    Document,
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)


def check_and_get_sequence_lengths(rows: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    pieces_by_sequence = defaultdict(list)
    for row in rows:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in map(sorted, pieces_by_sequence.values()):
        offsets, lengths = zip(*pieces)
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
    return [
        sum(length for _, length in pieces) for pieces in pieces_by_sequence.values()
    ]


def test_best_two_fit_swaps_shortest_piece_for_two_to_beat_greedy_packing():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[i] for i in piece_indices]
        for piece_indices in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=40))
def test_every_piece_is_packed_once_and_no_improving_swap_remains(lengths):
    remaining = set(range(len(lengths)))
    for piece_indices in best_two_fit(lengths, 40):
        assert len(set(piece_indices)) == len(piece_indices) and remaining.issuperset(
            piece_indices
        )
        remaining.difference_update(piece_indices)
        packed_lengths = [lengths[i] for i in piece_indices]
        assert sum(packed_lengths) <= 40
        gains = (
            lengths[a] + lengths[b] - min(packed_lengths)
            for a, b in combinations(remaining, 2)
        )
        assert len(packed_lengths) == 1 or not any(
            0 < gain <= 40 - sum(packed_lengths) for gain in gains
        )
    assert not remaining


def test_packing_overhead_is_about_one_sequence_per_lane(spark):
    rng = random.Random(6)
    lengths = [min(int(rng.lognormvariate(6.3, 1.2)) + 1, 4096) for _ in range(12_000)]
    pieces_df = with_conflicting_columns(
        create_partitioned_df(
            spark,
            [(1, length) for length in (*lengths, None)],
            "doc_id int, length int",
        )
    )
    packed_rows = pack_pieces(pieces_df, 4096, lane_pieces=3_001).collect()
    assert_conflicting_columns_preserved(packed_rows)
    sequence_lengths = check_and_get_sequence_lengths(packed_rows)
    assert len(packed_rows) == 12_001 and max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= math.ceil(sum(lengths) / 4096) + 4


def test_rejects_out_of_range_lengths_and_accepts_empty_input(spark):
    pieces_df = create_partitioned_df(spark, [(11,), (-1,), (10,)], "length long")
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 10)
    assert pack_pieces(pieces_df.limit(0), 10).isEmpty()


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_token_ids_match_full_text_tokenization(
    spark, odd, tokenizer_dir, name, word_by_word
):
    tokenizer_path = str(tokenizer_dir / name)
    edge_cases = "a " * 255, "a " * 256, "e \u0301 ΟΔΟΣ 's' x'll \x01 x\x01y \x1f"
    documents = [*odd, *(Document(1, text) for text in edge_cases)]
    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for document in documents:
        token_ids = np.array(
            [*tokenizer.encode(document.text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        chunks = np.split(token_ids, range(256, len(token_ids), 256))
        expected += [
            (document.doc_id, i, 256 * i, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]

    packed_df = pack_pieces(
        tokenize_documents(
            create_partitioned_df(spark, documents),
            tokenizer_path,
            256,
            1,
            word_by_word,
        ),
        256,
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset").collect(), expected)
    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert_same_rows(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_word_by_word_mode_rejects_tokenizer_that_encodes_whitespace(
    spark, tokenizer_dir
):
    with pytest.raises(ValueError, match="encodes white space"):
        tokenize_documents(
            create_partitioned_df(spark, []),
            str(tokenizer_dir / "byte_bpe_50k.json"),
            8,
            1,
            word_by_word=True,
        )
