"""Test that the sketch join finds exactly the same pairs and connected components as an all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcensus.llm.kernels.parity import (
    BAND_MASK,
    SizeBands,
    build_folded_sketches,
    build_shingle_sets,
    find_similar_pairs,
)
from shelfcensus.llm.parity_join import (
    drop_near_copies,
    similar_pairs,
    similarity_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows, find_ancestor_nodes, get_physical_plan


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in sorted(rows)]
    min_similarity = Fraction(str(threshold))
    pairs = (
        (b, a, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and y
    )
    return [
        (b, a, float(jaccard)) for b, a, jaccard in pairs if jaccard >= min_similarity
    ]


def brute_force_components(rows, width, threshold):
    component_by_doc = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in brute_force_similar_pairs(rows, width, threshold):
        min_id, max_id = sorted((component_by_doc[a], component_by_doc[b]))
        component_by_doc = {
            doc_id: min_id if component_id == max_id else component_id
            for doc_id, component_id in component_by_doc.items()
        }
    return [
        (doc_id, len(shingles(text, width)), component_by_doc[doc_id])
        for doc_id, text in rows
    ]


def generate_near_duplicates():
    """Generate near-threshold duplicates of varied lengths, a dense cluster, a transitive chain and texts sharing a line."""
    sizes = (1, 3, 5, 8, 11, 17, 24, 36, 55, 80, 130, 300)
    texts = [
        apply_random_edits(
            generate_text(size, size), (size, n), n * size // 150 + n % 2
        )
        for size in sizes
        for n in range(8)
    ]
    texts += [
        apply_random_edits(generate_text("crowd", 100), n, n % 7) for n in range(90)
    ]
    texts += [
        " ".join(generate_text("chain", 200).split()[start : start + 60])
        for start in range(0, 120, 3)
    ]
    texts += [generate_text("growing", size) for size in range(1, 40)]
    texts += [
        f"{generate_text('common', 15)}\n{generate_text(n, n)}" for n in range(30)
    ]
    random.Random(1).shuffle(texts)
    return list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                texts[0].title().replace(" ", "\t "),
            ]
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold", "cohort_documents"),
    [(4, 0.85, 512), (4, 0.85, 3), (5, 0.8, 8), (1, 0.5, 8), (2, 1.0, 8)],
)
def test_components_match_brute_force(spark, width, threshold, cohort_documents):
    components_df = similarity_components(
        documents(spark, generate_near_duplicates()), width, threshold, cohort_documents
    )
    assert_rows(
        components_df,
        brute_force_components(generate_near_duplicates(), width, threshold),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    pairs = brute_force_similar_pairs(generate_near_duplicates(), 4, 0.85)
    duplicate_ids = {doc_id for doc_id, _, jaccard in pairs if jaccard == 1}
    expected = [
        (a, b, jaccard)
        for a, b, jaccard in pairs
        if b not in duplicate_ids and (jaccard == 1 or a not in duplicate_ids)
    ]
    assert_rows(
        similar_pairs(
            documents(spark, generate_near_duplicates()), 4, 0.85, cohort_documents=16
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, generate_text("a", 20)),
        (2, generate_text("a", 17)),
        (3, generate_text("b", 20)),
        (4, generate_text("b", 16)),
    ]
    assert_rows(similar_pairs(documents(spark, rows), 1, 0.85), [(2, 1, 0.85)])


def test_similar_sets_share_more_block_keys_than_can_be_pruned():
    rows = [(n, text or "") for n, text in generate_near_duplicates()]
    bands = SizeBands(Fraction(4, 5))
    doc_indices, keys = bands.block_keys(
        build_shingle_sets(pa.array([text for _, text in rows]), 3)
    )
    for a, b, _ in brute_force_similar_pairs(rows, 3, 0.8):
        shared_keys = np.intersect1d(keys[doc_indices == a], keys[doc_indices == b])
        assert (
            np.bincount(shared_keys & BAND_MASK, minlength=len(bands.spare))
            > bands.spare
        ).any()


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = [text or "" for _, text in generate_near_duplicates()[:80]]
    sketches = build_folded_sketches(build_shingle_sets(pa.array(texts), 4))
    shingle_sets = [shingles(text, 4) for text in texts]
    for a, b in combinations(range(80), 2):
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(
            shingle_sets[a] ^ shingle_sets[b]
        )


def test_near_duplicate_cluster_yields_spanning_tree():
    shingle_sets = build_shingle_sets(
        pa.array([f"{generate_text('crowd', 100)} {n}" for n in range(300)]), 5
    )
    assert (
        len(
            find_similar_pairs(
                shingle_sets, np.arange(300), Fraction(4, 5), spanning=True
            )
        )
        == 299
    )


def test_null_and_duplicate_ids_and_very_long_texts(spark):
    text_a = generate_text(1, 24)
    text_b = generate_text(2, 24)
    long_text = generate_text(3, 200_004, vocabulary=10**6)
    rows = [
        (None, text_a),
        (1, text_a),
        (2, text_b),
        (2, text_b),
        (3, text_a),
        (3, text_b),
        (4, long_text),
        (5, f"{long_text} more"),
    ]
    expected = [
        (None, 20, None),
        (1, 20, 1),
        *[(2, 20, 1), (3, 20, 1)] * 2,
        (4, 200_000, 4),
        (5, 200_001, 4),
    ]
    assert_rows(
        similarity_components(
            add_colliding_columns(documents(spark, rows), "n_shingles", "component_id")
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_and_null_only_input(spark, rows):
    assert_rows(similarity_components(documents(spark, rows)), [(1, 0, 1)] * len(rows))


def test_keeps_one_document_per_component_with_all_columns(spark):
    text = generate_text(1, 60)
    expected = [
        (1, text),
        (4, generate_text(2, 60)),
        (5, ""),
        (6, ""),
        (7, None),
        (None, text),
    ]
    deduplicated_df = drop_near_copies(
        add_colliding_columns(
            documents(spark, [(3, text), (2, f"{text} more"), (1, text), *expected])
        )
    )
    assert [
        ancestors.count("Exchange")
        for ancestors in find_ancestor_nodes(
            get_physical_plan(deduplicated_df), "LocalTableScan"
        )
    ] == [1]
    assert_colliding_columns_preserved(deduplicated_df)
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)
