"""Compare SimHash groups, embedding groups and their connected components with brute-force results."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from roadwatch.llm import components, embeddings
from roadwatch.llm.embeddings import find_near_duplicate_vectors
from roadwatch.llm.hamming_trie import find_hamming_links
from roadwatch.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    reference_components,
    random_text,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_simhash_groups_match_brute_force(spark):
    texts = [
        random_text(n % 12, 300) + " Tail" * (n // 12) + random_text(n, n % 5)
        for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a B c",
        "a b c d",
        "a b c d e",
        *[random_text(n, 110_000) for n in range(4)],
    ]
    fingerprints = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    links = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in links)

    docs = with_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "node", "component_id"
    )
    rows_by_id = collect_by_id(group_near_duplicates(docs))
    assert [
        rows_by_id[n].fingerprint % 2**64 for n in range(len(texts))
    ] == fingerprints
    assert {
        n: row.component_id for n, row in rows_by_id.items()
    } == reference_components(rows_by_id, links)


@pytest.mark.parametrize(
    "distance, pair_rows", [(0, 10**6), (4, 10**6), (7, 10**6), (4, 60)]
)
def test_trie_join_components_match_brute_force(spark, distance, pair_rows):
    rng, fingerprints = Random(distance), set()
    for cluster_size in [2] * 300 + [200]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size - 1):
            flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
            fingerprints |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    nodes = [value - 2**63 for value in fingerprints]
    expected_links = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    actual_links = find_hamming_links(
        make_df(spark, zip(nodes), "node long"), distance, pair_rows
    ).collect()
    assert reference_components(nodes, actual_links) == reference_components(
        nodes, expected_links
    )


def test_dense_cluster_yields_linear_number_of_links(spark):
    cluster_df = spark.range(2**14).selectExpr("shiftleft(id, 20) AS node")
    assert 2**14 - 1 <= find_hamming_links(cluster_df, 4).count() < 5 * 2**14


def test_deduplication_keeps_one_row_per_group(spark):
    a = random_text("a")
    b = random_text("b")
    c = random_text("c")
    docs = make_documents(
        spark, [a, a, a, b, b, c, None, "", a], [1, 1, 2, 2, 3, 4, 5, 6, None]
    )
    docs = with_conflicting_columns(docs, "fingerprint", "whole", "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(1, a), (2, b), (4, c), (5, None), (None, a)]
    )


def test_chain_and_star_across_partitions_form_two_components(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 1)
    links = spark.range(60_000).selectExpr(
        "id AS node", "IF(id < 30000, id + 1, 59999) AS other"
    )
    nodes = spark.range(60_002).selectExpr("id AS node", "id + 5 AS least_id")
    labelled_df = components.label_components(
        nodes, links.filter("node != 30000").repartition(8)
    )
    component_sizes = dict(labelled_df.groupBy("component_id").count().collect())
    assert component_sizes == {5: 30_001, 30_006: 29_999, 60_005: 1, 60_006: 1}


@pytest.mark.parametrize(
    "layout", [{}, {"cell_rows": 2, "block_dims": 3}, {"tile_values": 1500}]
)
def test_vector_links_match_brute_force(spark, layout):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 20))[[*range(60)] * 5 + [0] * 150]
    vectors = (centres + rng.normal(0, 0.23, centres.shape)).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:30], 4 * vectors[20:50]])
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    result_df = find_near_duplicate_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), **layout
    )
    assert to_multiset(result_df) == to_multiset(
        (n, adjacency[n].sum(), min_id, n == min_id)
        for n, min_id in component_ids.items()
    )


def test_fine_grid_is_shuffled_in_multiple_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(300, 16)), 2, axis=0) + rng.normal(
        0, 0.02, (600, 16)
    )
    original_passes = embeddings._passes
    pass_sizes = []

    def record_pass_sizes(*args):
        for tiles in original_passes(*args):
            pass_sizes.append(tiles.count())
            yield tiles

    monkeypatch.setattr(embeddings, "MIN_PASS_VALUES", 1)
    monkeypatch.setattr(embeddings, "_passes", record_pass_sizes)
    result_df = find_near_duplicate_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), cell_rows=40
    )
    assert to_multiset(result_df) == to_multiset(
        (n, 1, n - n % 2, n % 2 == 0) for n in range(600)
    )
    assert max(pass_sizes) < 2.5 * 600 and sum(pass_sizes) > 4 * 600


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (22, [3e38, 0.0]),
    ]
    rows += [
        (30, [1.0, 0, 0, 0, 0]),
        (31, [19.0, 6, 1, 1, 1]),
        *[(40, [2.0])] * 2,
        (None, [-1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA), "node", "n_links")
    )
    expected = [(n, 0, n, True) for n in range(12)] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False), *[(40, 1, 40, True)] * 2]
    assert to_multiset(result_df) == to_multiset([*expected, (None, 0, None, True)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
    assert find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).count() == 0
