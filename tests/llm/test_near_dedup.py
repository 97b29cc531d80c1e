"""Tests for near-duplicate detection and its stages against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    replace_random_words,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples
from vanewatch.llm import near_dedup
from vanewatch.llm.components import connected_components
from vanewatch.llm.hamming import MultiIndex, build_candidate_groups
from vanewatch.llm.minhash import MinHash
from vanewatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from vanewatch.llm.overlap_bounds import group_by_rare_shingles, filter_by_overlap_bound


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts):
    sets = [shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in enumerate(sets)
    ]


def build_adversarial_corpus():
    """Build a corpus of variants on both sides of the threshold, a transitive chain, boilerplate and edge cases."""
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    chain = [generate_text(3, 120)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], 3, step))
    texts = [replace_random_words(base, 1 + i % 6, i) for i in range(120)] + chain
    texts += [f"{boilerplate} {generate_text(100 + i, 4 + i)}" for i in range(70)]
    texts += [
        None,
        "",
        " ",
        "one",
        "ONE",
        "one\ntwo",
        "one two",
        "two one",
        "É",
        "é",
        "a b c d e",
        "a b c d",
    ]
    texts += ["la " * 9, "la " * 30, "a\u00a0b", "a b", base, base.upper()]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [256, 6])
def test_components_match_brute_force_regardless_of_block_size(
    spark, as_at_scale, block
):
    texts = build_adversarial_corpus()
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, texts), block_documents=block)
    ) == brute_force_near_duplicates(texts)


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows generated for cross-block comparisons."""
    row_counts = []
    original_fn = near_dedup._tiles_across_blocks

    def tiles_spy(candidates_df):
        row_counts.append(original_fn(candidates_df).count())
        return original_fn(candidates_df)

    monkeypatch.setattr(near_dedup, "_tiles_across_blocks", tiles_spy)
    return row_counts


def test_large_groups_just_below_threshold_avoid_all_pairs_comparison(spark, tile_rows):
    prefix = generate_text(1, 160)
    template = generate_text(2, 160)
    original = generate_text(3, 200)
    two_clusters = [
        f"{prefix} {generate_text(4 + i // 300, 35)} copy{i}" for i in range(600)
    ]
    pages = [f"{template} {generate_text(1000 + i, 35)}" for i in range(300)]
    cluster = [f"{original} copy{i}" for i in range(300)]
    near_misses = [
        f"{' '.join(original.split()[:165])} {generate_text(2000 + i, 35)}"
        for i in range(300)
    ]
    texts = [*two_clusters, *pages, *cluster, *near_misses]
    actual = collect_sorted_tuples(
        find_near_duplicates(documents(spark, texts), block_documents=20),
        "doc_id",
        "component_id",
    )
    expected = [
        *[0] * 300,
        *[300] * 300,
        *range(600, 900),
        *[900] * 300,
        *range(1200, 1500),
    ]
    assert actual == list(enumerate(expected))
    assert tile_rows[0] < len(texts)


def test_overlap_bound_retains_both_documents_of_every_similar_pair(spark, as_at_scale):
    rng, members = random.Random(3), []
    for pivot in range(150):
        shared_shingles = range(pivot * 100, pivot * 100 + rng.randint(3, 40))
        for _ in range(rng.randint(2, 8)):
            # Some ids are duplicated, with different shingle sets.
            doc_id = pivot * 100 + rng.randrange(12)
            unique_shingles = [-rng.getrandbits(60) for _ in range(rng.randrange(7))]
            members.append(
                (
                    pivot,
                    doc_id,
                    doc_id - doc_id % 2,
                    {*shared_shingles[rng.randrange(3) :], *unique_shingles},
                )
            )
    candidate_rows = {
        (pivot, doc_id, component, pivot * 100)
        for pivot, doc_id, component, _ in members
    }
    shingle_rows = [
        (doc_id, component, list(shingle_set))
        for _, doc_id, component, shingle_set in members
    ]
    filtered_df = filter_by_overlap_bound(
        table(
            spark, "pivot long, id long, component long, largest long", candidate_rows
        ),
        table(spark, "id long, component long, shingles array<long>", shingle_rows),
        percent=75,
    )
    matched_ids = {
        (doc_id,)
        for (_, id_a, component_a, set_a), (
            _,
            id_b,
            component_b,
            set_b,
        ) in combinations(members, 2)
        if component_a != component_b
        and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
        for doc_id in (id_a, id_b)
    }
    actual = collect_sorted_tuples(filtered_df, "id")
    assert matched_ids <= set(actual) and len(set(actual)) == len(actual) < 1.2 * len(
        matched_ids
    ) < len(candidate_rows)


def test_templated_pages_with_shared_passages_avoid_all_pairs_comparison(
    spark, tile_rows
):
    rng = random.Random(0)
    template = generate_text(1, 90)
    passages = [generate_text(10 + i, 30) for i in range(150)]
    texts = [" ".join([template, *rng.sample(passages, 2)]) for _ in range(700)]
    expected = brute_force_near_duplicates(texts)
    assert (
        collect_sorted_tuples(
            find_near_duplicates(documents(spark, texts), block_documents=20)
        )
        == expected
    )
    assert not all(is_kept for *_, is_kept in expected) and tile_rows[0] < 10 * len(
        texts
    )


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_similar_sets_share_a_rare_shingle(spark, as_at_scale, percent):
    rng, members = random.Random(4), []
    for cluster_id in range(100):
        shared_shingles = range(cluster_id * 20, cluster_id * 20 + rng.randint(1, 30))
        for _ in range(6):
            # Some ids are duplicated, with identical or different shingle sets.
            doc_id, shingle_set = cluster_id * 100 + rng.randrange(12), {
                shingle for shingle in shared_shingles if rng.random() < 0.9
            }
            members.append(
                (
                    doc_id,
                    doc_id - doc_id % 2,
                    shingle_set | {-rng.getrandbits(60) for _ in range(doc_id % 3)},
                )
            )
    rows = [
        (doc_id, component, list(shingle_set))
        for doc_id, component, shingle_set in members
    ]
    groups = {doc_id: set() for doc_id, *_ in members}
    groups_df = group_by_rare_shingles(
        table(spark, "id long, component long, shingles array<long>", rows), percent
    )
    for pivot, doc_id in collect_sorted_tuples(groups_df, "pivot", "id"):
        groups[doc_id].add(pivot)
    edges = [
        (id_a, id_b)
        for (id_a, component_a, set_a), (id_b, component_b, set_b) in combinations(
            members, 2
        )
        if component_a != component_b
        and set_a
        and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    assert edges and all(groups[id_a] & groups[id_b] for id_a, id_b in edges)


def test_large_component_avoids_all_pairs_comparison_when_pivot_is_not_a_member(
    spark, tile_rows
):
    base = generate_text(1, 200)
    texts = [
        f"{base} {generate_text(2, 70)}",
        *(replace_random_words(base, 1, seed) for seed in range(1000)),
    ]
    result_df = find_near_duplicates(documents(spark, texts), block_documents=40)
    assert collect_sorted_tuples(result_df.groupBy("component_id").count()) == [
        (0, 1),
        (1, 1000),
    ] and tile_rows[0] < 2 * len(texts)


def test_matches_at_threshold_but_not_one_shingle_below(spark):
    words = generate_text(4, 45).split()
    texts = [
        " ".join(words[:34]),
        " ".join(words[:44]),
        " ".join(reversed(words[11:])),
        " ".join(reversed(words)),
    ]
    assert collect_sorted_tuples(find_near_duplicates(documents(spark, texts))) == [
        (0, 30, 0, True),
        (1, 40, 0, False),
        (2, 30, 2, True),
        (3, 41, 3, True),
    ]


def test_long_texts_are_compared_without_truncation(spark):
    same_prefix_text = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(5, 100_000)
    docs = documents(
        spark, [LONG_TEXT, same_prefix_text, f"{generate_text(6, 5_000)} {LONG_TEXT}"]
    )
    assert collect_sorted_tuples(
        find_near_duplicates(docs), "doc_id", "component_id"
    ) == [(0, 0), (1, 1), (2, 0)]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    text_a = generate_text(7, 60)
    text_b = generate_text(8, 60)
    rows = [
        (None, text_a),
        (-5, text_a),
        (-5, text_a),
        (2**62, text_a),
        (2**62, text_b),
        (9, replace_random_words(text_b, 1, 0)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    actual = collect_sorted_tuples(
        find_near_duplicates(docs), "doc_id", "component_id", "kept"
    )
    assert actual == [
        (None, None, True),
        *[(-5, -5, True)] * 2,
        (9, -5, False),
        *[(2**62, -5, False)] * 2,
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(None,), (-5,), (-5,)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 0), MultiIndex(3, 4, 1), MultiIndex(2, 6, 2)]
)
def test_signatures_within_hamming_radius_share_a_candidate_group(spark, index):
    rng = random.Random(1)
    signatures = [[rng.randrange(2) for _ in range(index.length)] for _ in range(60)]
    signatures_df = table(
        spark, "id long, signature array<smallint>", enumerate(signatures)
    )
    groups = [set() for _ in signatures]
    for pivot, doc_id in collect_sorted_tuples(
        build_candidate_groups(signatures_df, index)
    ):
        groups[doc_id].add(pivot)
    distances = {
        (a, b): sum(map(int.__ne__, signatures[a], signatures[b]))
        for a, b in combinations(range(60), 2)
    }
    assert index.radius in distances.values()
    assert all(
        groups[a] & groups[b]
        for (a, b), distance in distances.items()
        if distance <= index.radius
    )


def test_rejects_index_radius_too_small_for_threshold():
    assert MinHash().index.chance_beyond_radius(0.75) < 3e-5
    with pytest.raises(ValueError, match="too small"):
        MinHash(percent=60)


@pytest.mark.parametrize("links_per_task", [10_000, 15])
def test_connected_components_of_path_star_and_random_graphs(
    spark, as_at_scale, links_per_task
):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(150, 199)), (7, 7)]
    edges += [(rng.randrange(50, 120), rng.randrange(50, 120)) for _ in range(45)]
    components_df = connected_components(
        table(spark, "a long, b long", edges).repartition(8), links_per_task
    )
    assert collect_sorted_tuples(components_df) == [
        pair
        for pair in reference_connected_components(range(200), edges).items()
        if pair[0] != pair[1]
    ]
