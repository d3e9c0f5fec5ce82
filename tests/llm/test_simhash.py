import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    doc,
    create_documents_df,
    prose,
    reference_component_roots,
    with_conflicting_columns,
    words_of,
)
from velotide.llm.components import find_connected_components
from velotide.llm.simhash import (
    build_range_join_sides,
    drop_near_duplicates,
    group_near_duplicates,
    find_near_pairs,
    choose_segment_count,
)


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words_of(text)
    ]
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("segments", [None, 32])
def test_groups_match_brute_force_comparison(spark, segments):
    near_duplicates = [f"{prose(n % 4, 600)} {prose(n, n % 9)}" for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE TWO",
        "a b c d",
        "É a",
        "é a",
        *near_duplicates,
        prose("long", 70_000),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert {distance(fingerprints[a], fingerprints[b]) for a, b in edges} == {0, 1, 2}
    rows_by_id = collect_by_id(
        group_near_duplicates(create_documents_df(spark, texts), segments=segments)
    )
    assert [
        rows_by_id[n].fingerprint % 2**64 for n in range(len(texts))
    ] == fingerprints
    assert [
        rows_by_id[n].component_id for n in range(len(texts))
    ] == reference_component_roots(len(texts), edges)


def test_segment_count_grows_with_corpus_size_to_limit_collisions():
    assert [
        choose_segment_count(size) for size in (0, 10**6, 10**9, 10**10, 10**11)
    ] == [16, 16, 16, 32, 32]


@pytest.mark.parametrize(
    "max_distance, segments, cell_points",
    [(2, 16, 256), (2, 32, 2), (2, 8, 2), (1, 32, 1), (3, 8, 256)],
)
def test_range_join_finds_all_pairs_in_skewed_cells(
    spark, max_distance, segments, cell_points
):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(3))):
        for _ in range(60):
            flipped_bits = rng.sample([*range(12), *range(56, 64)], rng.randrange(4))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    pairs_df = find_near_pairs(fingerprints_df, max_distance, segments, cell_points)
    assert set(map(tuple, pairs_df.collect())) == {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    }


def test_range_join_splits_cell_skewed_only_by_neighbour_probes(spark):
    rng, fingerprints = random.Random(3), set()
    nibbles_by_popcount = {
        popcount: [nibble for nibble in range(16) if nibble.bit_count() == popcount]
        for popcount in (1, 2, 3)
    }
    # Fill each of the 32 cells adjacent to the grid centre exactly to capacity, leaving the centre empty.
    for _ in range(16):
        centre = [rng.choice(nibbles_by_popcount[2]) for _ in range(16)]
        for axis, popcount in product(range(16), (1, 3)):
            neighbour = [
                *centre[:axis],
                rng.choice(nibbles_by_popcount[popcount]),
                *centre[axis + 1 :],
            ]
            fingerprints.add(
                int.from_bytes(
                    bytes.fromhex("".join(f"{nibble:x}" for nibble in neighbour)),
                    signed=True,
                )
            )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    probe_rows = build_range_join_sides(fingerprints_df, 2, 16, 16)[0].collect()
    assert max(Counter(row.cell for row in probe_rows).values()) == 512
    assert max(Counter((row.cell, row.share) for row in probe_rows).values()) <= 32
    assert set(map(tuple, find_near_pairs(fingerprints_df, 2, 16, 16).collect())) == {
        pair for pair in combinations(sorted(fingerprints), 2) if distance(*pair) <= 2
    }


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        doc(doc_id, prose("hot"), source=str(doc_id))
        for doc_id in (None, *range(5, 300), 5, 5)
    ]
    rows += [doc(None, prose(1)), doc(None, prose(1).upper()), doc(None, prose(2))]
    rows += [doc(5, prose(3)), doc(400, None), doc(401, " ")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "component_id", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        ((row.text or "").lower(), row.doc_id) for row in deduplicated_df.collect()
    ) == sorted(
        [
            ("", 400),
            *(
                (prose(seed).lower(), doc_id)
                for seed, doc_id in [("hot", 5), (1, None), (2, None), (3, 5)]
            ),
        ]
    )


def test_empty_input_yields_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_graph_contraction_finds_chain_and_star_components(spark):
    chain = random.Random(2).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(150, 299)),
        (130, 131),
        (132, 132),
    ]
    nodes_df = spark.range(300).selectExpr("-id AS node", "id AS first_id")
    edges_df = spark.createDataFrame(
        pa.table({"a": [-a for a, _ in edges], "b": [-b for _, b in edges]})
    )
    rows_by_id = collect_by_id(
        find_connected_components(nodes_df, edges_df, max_task_links=50), "first_id"
    )
    assert [
        rows_by_id[n].component_id for n in range(300)
    ] == reference_component_roots(300, edges)
