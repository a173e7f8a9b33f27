import random
from itertools import combinations

import pytest
import xxhash

from stayrisk.llm.components import connected_components
from stayrisk.llm.hamming_balls import link_fingerprints
from stayrisk.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lower,
    generate_text,
    to_sorted_tuples,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = find_component_roots(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    component_ids = {}
    for doc_id, fingerprint in sorted(
        (row[0], fingerprint)
        for row, fingerprint in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ):
        component_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, component_ids.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]


@pytest.mark.parametrize(
    ("max_distance", "group_variants", "broadcast_buckets"),
    [
        (0, 2**21, 0),
        (1, 2**21, 0),
        (3, 2**21, 0),
        (4, 2**21, 0),
        (4, 2000, 0),
        (4, 2000, 10**6),
    ],
)
def test_linked_components_match_brute_force_search(
    frame, monkeypatch, max_distance, group_variants, broadcast_buckets
):
    monkeypatch.setattr(
        "stayrisk.llm.hamming_balls._MAX_BROADCAST_BUCKETS", broadcast_buckets
    )
    rng = random.Random(max_distance)
    unsigned_fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(600):
        bits = rng.choice([range(64), range(48, 64)])
        near_duplicate = rng.choice(unsigned_fingerprints) ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(1, 6))
        )
        unsigned_fingerprints.append(
            near_duplicate if rng.random() < 0.9 else rng.getrandbits(64)
        )
    fingerprints = {value - 2**64 * (value >> 63) for value in unsigned_fingerprints}
    df = frame("fingerprint long", [(value,) for value in fingerprints])
    edges = link_fingerprints(df, max_distance, group_variants).collect()
    reference_edges = find_near_duplicate_pairs(fingerprints, max_distance)
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, reference_edges
    )


def test_connected_components_on_large_path_and_star_graphs(frame, as_if_large):
    path_nodes = random.Random(0).sample(range(-400, 400), 800)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    expected = [(node, -400) for node in range(-399, 400)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert to_sorted_tuples(
        connected_components(frame("node long, parent long", edges)).collect()
    ) == to_sorted_tuples(expected)


def test_find_near_duplicates_handles_edge_cases_and_transitive_matches(documents):
    rng = random.Random(0)
    tokens = generate_text(7, 1500).split()
    rows = list(EDGE_CASE_TEXTS)
    for i in range(60):
        tokens[rng.randrange(len(tokens))] = f"edit{i}"
        rows.append((200 - i, " ".join(tokens)))
    expected = reference_components(rows)
    actual = find_near_duplicates(documents(rows)).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_sorted_tuples(expected)
    assert (
        expected[-1][2] == expected[-60][2]
        and (expected[-1][1] ^ expected[-60][1]).bit_count() > 4
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(documents):
    docs = documents(EDGE_CASE_TEXTS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [1, 4, 6, 7, 8, 9, 10, 11, 12, 13, 13, None, -(2**63)]
    assert sorted(
        (row.doc_id for row in deduplicated_df.collect()), key=repr
    ) == sorted(expected, key=repr)
    assert drop_near_duplicates(documents([])).collect() == []
