import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hearthplan.llm.anchors import COVERING_RADIUS, assign_anchors, build_hamming_edges
from hearthplan.llm.queries import simhash_near_dedup
from hearthplan.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    collect_multiset,
    create_df,
    make_edge_case_rows,
    generate_text,
    rank,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def signed(number):
    return number - 2**64 * (number >= 2**63)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def create_fingerprints_df(spark, fingerprints):
    return create_df(
        spark, [(fp,) for fp in fingerprints], [("fingerprint", pa.int64())]
    )


def make_near_duplicates():
    rows = []
    for seed in range(5):
        words = generate_text(seed, 400).split()
        for step in range(8):
            words[step * 50] = "changed"
            rows.append((1000 - 10 * seed - step, " ".join(words)))
    return rows


def test_fingerprints_and_groups_match_all_pairs_reference(either_spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    fingerprints = [signed(reference_simhash(text)) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 3
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for (other_id, _), other_fp in zip(rows, fingerprints)
                    if other_fp in components[fp]
                ),
                key=rank,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert collect_multiset(
        near_duplicate_groups(create_df(either_spark, rows))
    ) == Counter(expected)


@pytest.mark.parametrize(
    "distance, cell_rows", [(0, 1024), (1, 1024), (3, 1024), (3, 8), (4, 64)]
)
def test_anchor_edge_components_match_all_pairs_reference(spark, distance, cell_rows):
    rng = random.Random(distance)

    def flip_bits(fp, n_bits, bit_width=64):
        return fp ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    originals = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [
        flip_bits(originals[0], rng.randint(3, 6), bit_width=24) for _ in range(200)
    ]
    fingerprints = set(
        map(
            signed,
            originals
            + dense_cluster
            + [flip_bits(fp, distance + rng.randint(0, 1)) for fp in originals],
        )
    )
    edges = build_hamming_edges(
        create_fingerprints_df(spark, fingerprints), distance, cell_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_anchor_assignments_respect_covering_radius_and_fanout_bound(spark):
    fingerprints = [signed(random.Random(seed).getrandbits(64)) for seed in range(200)]
    assignments = assign_anchors(
        create_fingerprints_df(spark, fingerprints), 3
    ).collect()
    for fingerprint, anchor, resident in assignments:
        half = fingerprint >> 32 * (anchor % 2) & 2**32 - 1
        assert (half ^ anchor // 2).bit_count() <= COVERING_RADIUS + (not resident)
    assert sum(assignment.resident for assignment in assignments) == 2 * len(
        fingerprints
    )
    assert len(assignments) <= 36 * len(fingerprints)


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    fingerprints = range(2**10)
    assert (
        build_hamming_edges(create_fingerprints_df(spark, fingerprints), 3).count()
        < len(find_close_pairs(fingerprints, 3)) / 8
    )


def test_keeps_only_first_row_per_group(spark):
    docs = create_df(
        spark,
        make_edge_case_rows()
        + make_near_duplicates()
        + [(50, generate_text("hot", 30))] * 40,
    )
    component_ids = {row.component_id for row in near_duplicate_groups(docs).collect()}
    deduped_rows = drop_near_duplicates(docs).collect()
    fingerprints = [reference_simhash(row.text) for row in docs.collect()]
    assert {row.doc_id for row in deduped_rows} == component_ids
    assert len(deduped_rows) == len(
        set(
            find_connected_components(
                fingerprints, find_close_pairs(fingerprints, 3)
            ).values()
        )
    )


def test_query_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    rows = [(1, None), (2, "a b c d"), (3, "A  b\tc d"), (4, "x")]
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{reference_simhash(text):016x}", component_id)
        for (doc_id, text), component_id in zip(rows, [1, 2, 2, 4])
    ]
    assert collect_multiset(simhash_near_dedup(spark, str(tmp_path))) == Counter(
        expected
    )
