import random
from itertools import groupby

import numpy as np
import pytest

from spendloom.llm.substring_dedup import (
    deduplicate_passages_with_stats,
    drop_repeated_passages,
    find_repeated_windows,
    rolling_hashes,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    Document,
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    split_words,
    with_conflicting_columns,
)


def brute_force_substring_dedup(documents: list[Document], window: int) -> list[tuple]:
    def get_sliding_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in documents:
        for passage in (
            get_sliding_windows(split_words(text)) if doc_id is not None else ()
        ):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    results = []
    for doc_id, text, *_ in documents:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, passage in enumerate(get_sliding_windows(words))
            if doc_id is not None and min_doc_ids[passage] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        removed_spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_indices),
                [(span[0], span[-1] + 1) for span in removed_spans],
            )
        )
    return results


def outcome(rows: list) -> list[tuple]:
    return [
        (
            r.doc_id,
            split_words(r.text),
            r.n_words,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
        )
        for r in rows
    ]


def test_edge_case_documents_match_brute_force(spark, odd):
    deduplicated_rows = deduplicate_passages_with_stats(
        with_conflicting_columns(create_partitioned_df(spark, odd))
    ).collect()
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert_same_rows(outcome(deduplicated_rows), brute_force_substring_dedup(odd, 50))
    assert sum(row.n_removed > 0 for row in deduplicated_rows) > 12


@pytest.mark.parametrize("window", [1, 6])
def test_dense_overlaps_match_brute_force(spark, window):
    rng = random.Random(window)
    documents = [
        Document(rng.randrange(60), " ".join(rng.choices("abcd", k=rng.randrange(40))))
        for _ in range(80)
    ]
    deduplicated_df = deduplicate_passages_with_stats(
        create_partitioned_df(spark, documents), window
    )
    assert_same_rows(
        outcome(deduplicated_df.collect()),
        brute_force_substring_dedup(documents, window),
    )


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    texts = [
        "a b c",
        " x\ty\na  b c z\n",
        "q a b c \n",
        "a\nb\nc",
        None,
        "",
        " left  alone ",
    ]
    documents_df = create_partitioned_df(
        spark, list(enumerate(texts)), "doc_id int, text string"
    )
    expected = [
        (0, "a b c"),
        (1, " x\ty\nz\n"),
        (2, "q"),
        (4, None),
        (5, ""),
        (6, " left  alone "),
    ]
    assert collect_rows(drop_repeated_passages(documents_df, window=3)) == expected
    assert drop_repeated_passages(documents_df.limit(0)).isEmpty()


def test_rolling_hashes_match_direct_polynomial_evaluation():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    base, coefficients = 2**61 + 5, values.tolist()
    expected = [
        sum(coefficients[start + i] * base**i for i in range(7)) % 2**64
        for start in range(24)
    ]
    assert rolling_hashes(values, 7, base).tolist() == expected


def test_find_repeated_windows_shuffles_once(spark):
    documents_df = spark.range(3).selectExpr("id AS doc_id", "'a b' AS text")
    assert (
        find_repeated_windows(documents_df, 2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
