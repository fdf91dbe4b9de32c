import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hirelake.llm import queries
from hirelake.llm.groups import to_star_edges
from hirelake.llm.simhash import (
    Ring,
    SimHash,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, make_df, get_physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    min_reachable_ids,
    generate_prose,
    collect_records,
    read_sample_table,
)


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, generate_prose(0, 70_000)],
    ids=range(len(EDGE_CASE_TEXTS) + 1),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert SimHash().fingerprint((text or "").encode()) % 2**64 == reference_simhash(
        text
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_pairs_within_distance_share_a_key_and_pass_its_chain_filter(distance):
    ring = Ring(distance)
    flips = (
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    )
    differences = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
    found = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        candidates = np.flatnonzero(differences.view(np.int64) & mask == 0)
        found[
            candidates[
                ring.survivors(differences[candidates], np.full(len(candidates), start))
            ]
        ] = True
    assert found.all()


def test_finer_masks_cover_all_pairs_and_exclude_twelve_bits():
    ring = Ring(3)
    for _, mask in ring.keys():
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        differences = np.array(
            list(map(sum, combinations(free_bits, 3))), np.uint64
        ).view(np.int64)
        finer_masks = np.array(ring.finer_masks(mask))
        assert (differences[:, None] & finer_masks == 0).any(axis=1).all()
        assert set(np.bitwise_count(finer_masks.view(np.uint64))) == {64 - 12}


def test_chain_filter_prunes_nearly_all_random_candidates():
    start, mask = Ring(3).keys()[0]
    differences = (
        np.random.default_rng(0).integers(-(2**63), 2**63, 100_000) & ~mask
    ).view(np.uint64)
    assert len(Ring(3).survivors(differences, np.full(len(differences), start))) < 20


def test_star_edges_preserve_connected_components():
    src, dst = np.random.default_rng(0).integers(0, 300, (2, 250))
    component_ids = min_reachable_ids(range(300), list(zip(src.tolist(), dst.tolist())))
    roots, nodes = to_star_edges(src, dst)
    assert dict(zip(nodes.tolist(), roots.tolist())) == {
        node: root for node, root in component_ids.items() if node != root
    }


@pytest.mark.parametrize("tile_size", [2, 16, 1024])
def test_dense_cluster_components_match_brute_force_with_fewer_edges(spark, tile_size):
    rng = random.Random(0)
    cluster = [
        -77 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 4), rng.randint(0, 5)))
        for _ in range(900)
    ]
    chain = [123456789 ^ (8**length - 1) for length in range(20)]
    values = sorted({*cluster, *chain, *(rng.getrandbits(63) for _ in range(100))})
    reference_pairs = find_near_duplicate_pairs({value: value for value in values})
    df = make_df(spark, [(value,) for value in values], "fingerprint BIGINT")
    edges = collect_tuples(build_fingerprint_edges(df, SimHash(tile_size=tile_size)))
    assert min_reachable_ids(values, edges) == min_reachable_ids(
        values, reference_pairs
    )
    assert len(edges) < len(reference_pairs) / 4


def test_report_matches_brute_force(spark, medium_export):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(medium_export, "documents")
    }
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = min_reachable_ids(
        list(texts), find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    ]
    assert_same_rows(queries.simhash_duplicates(spark, medium_export), expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_prose(1, 5000)
    other_text = generate_prose(2)
    rows = [
        (4, long_text + " extra", "a"),
        (7, long_text.upper(), "b"),
        (9, None, "c"),
        (8, " ", "d"),
        (None, "", "e"),
    ]
    rows += [
        (2, other_text, "f"),
        (2, other_text, "f"),
        (2, generate_prose(3), "g"),
        (None, generate_prose(4), "h"),
    ]
    docs = make_df(spark, rows, "doc_id BIGINT, text STRING, fingerprint STRING")
    groups = collect_records(
        find_near_duplicate_groups(docs).fillna(-1, ["component_id"]), "component_id"
    )
    assert [row["component_id"] for row in groups] == [-1, 2, 2, 2, 4, 4, 8, 8, 8]
    assert_same_rows(drop_near_duplicates(docs), [rows[i] for i in (0, 3, 5, 7, 8)])


def test_deduplication_shuffles_texts_only_once(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(drop_near_duplicates(make_documents_df(spark, ["a", "b"])))
    assert len(re.findall(r"Exchange\nInput .*row#", plan)) == 1
