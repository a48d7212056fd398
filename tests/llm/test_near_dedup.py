"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from oddsmith.llm import frames, near_dedup
from oddsmith.llm.components import connected_components
from oddsmith.llm.minhash import MinHash
from oddsmith.llm.near_dedup import (
    JaccardSimilarity,
    drop_near_duplicates,
    find_duplicate_groups,
)
from oddsmith.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_docs_df,
    generate_text,
    create_docs_df_with_ids,
    split_on_whitespace,
)


def shingles(text):
    words = split_on_whitespace(ascii_lower(text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if component == high else component
                for node, component in components.items()
            }
    return components


def reference_near_dedup(texts, percent):
    shingle_sets = [shingles(text) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded():
    """Build a corpus with copies above and below the threshold, a transitive chain and a shared passage."""
    texts = [
        apply_random_edits(generate_text("popular", 150), n % 5, n) for n in range(200)
    ]
    texts += [
        apply_random_edits(generate_text(n // 3, 100), n % 3, n) for n in range(60)
    ]
    texts += [
        " ".join(generate_text("chain", 600).split()[start : start + 120])
        for start in range(0, 400, 8)
    ]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(n, 4 + n % 25)}"
        for n in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two words",
        "two\nWORDS ",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "tile", "broadcast"), [(85, 3_000, 0), (80, 10**6, 10**6)]
)
def test_duplicate_groups_match_all_pairs_reference(
    spark, crowded, monkeypatch, percent, tile, broadcast
):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", tile)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast)
    groups_df = find_duplicate_groups(
        create_docs_df(spark, crowded), JaccardSimilarity(percent)
    )
    assert sorted(groups_df.collect()) == reference_near_dedup(crowded, percent)


def test_finds_non_hub_pairs_at_inclusive_threshold(spark, monkeypatch):
    """With one-bin bands, a document that is a superset of the others is the hub of all their buckets."""
    monkeypatch.setattr(JaccardSimilarity, "minhash", MinHash(n_bands=2, band_rows=1))
    words = [f"w{n}" for n in range(200)]
    texts = [" ".join(words[: n_shingles + 4]) for n_shingles in (118, 100, 85, 72)]
    hub_buckets, *other_buckets = (
        MinHash(n_bands=2, band_rows=1)._sketch(pa.array(texts))[-1].to_pylist()
    )
    assert {*other_buckets[0]} & {*other_buckets[1]} <= {*hub_buckets}
    groups = sorted(
        find_duplicate_groups(
            create_docs_df(spark, texts), JaccardSimilarity(85)
        ).collect()
    )
    assert [row.component_id for row in groups] == [0, 1, 1, 3]


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    a = generate_text("a", 40)
    b = generate_text("b", 40)
    rows = [
        (None, a),
        (None, a),
        (-5, a),
        (-5, a),
        (7, a),
        (7, b),
        (2**63 - 1, b),
        (9, None),
    ]
    conflicting_cols = dict.fromkeys(
        ["kept", "count", "hub", "shingles", "component_id"], lit("mine")
    )
    deduped_df = drop_near_duplicates(
        create_docs_df_with_ids(spark, rows).withColumns(conflicting_cols)
    )
    assert deduped_df.columns == ["doc_id", "text", *conflicting_cols]
    expected = [(None, a), (None, a), (-5, a), (9, None)]
    assert Counter(deduped_df.collect()) == Counter(
        (*row, *["mine"] * 5) for row in expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", " ", ""]])
def test_handles_empty_and_blank_input(spark, texts):
    groups_df = find_duplicate_groups(create_docs_df(spark, texts))
    assert sorted(groups_df.collect()) == [(n, 0, n, True) for n in range(len(texts))]


@pytest.mark.parametrize("n_shared", [2, 20, 2_000])
def test_densified_signatures_estimate_jaccard_similarity(n_shared):
    rng, match_rates = np.random.default_rng(0), []
    for _ in range(200):
        union = rng.integers(1 << 63, size=2 * n_shared, dtype=np.uint64)
        shingle_hashes = np.concatenate(
            [union[: n_shared * 3 // 2], union[n_shared // 2 :]]
        )
        signature_a, signature_b = MinHash().signatures(
            shingle_hashes, np.full(2, n_shared * 3 // 2)
        )
        assert np.isin(signature_a, union).all()
        match_rates.append((signature_a == signature_b).mean())
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.015)


def test_connected_components_on_long_path_star_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 1000))]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    actual = connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    expected = reference_connected_components(range(1500), edges)
    assert sorted(actual) == [
        (node, component) for node, component in expected.items() if node != component
    ]
