"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if

from hoopmill.llm import jaccard_join, tight_regions, voronoi
from hoopmill.llm.components import find_component_roots
from hoopmill.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similarity_components,
    similarity_groups,
)
from hoopmill.runtime import Scratch, create_small_df
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)


def find_similar_pairs(sets, min_percent):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= min_percent * len(a | b)
    ]


def brute_force_clusters(texts, settings):
    def get_shingles(text):
        words = text.encode().lower().split()
        size = settings.shingle_words
        return {
            tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
        } - {()}

    sets = list(map(get_shingles, texts))
    component_ids, n_links = list(range(len(sets))), [0] * len(sets)
    for i, j in find_similar_pairs(sets, settings.min_percent):
        n_links[i] += 1
        n_links[j] += 1
        low, high = sorted((component_ids[i], component_ids[j]))
        component_ids = [low if label == high else label for label in component_ids]
    return [(i, len(sets[i]), component_ids[i], n_links[i]) for i in range(len(sets))]


def make_edit_chain(text, steps):
    """Yield successive one-word edits, so adjacent texts are similar but the endpoints are not."""
    for step in range(steps):
        text = replace_random_words(text, step, 1)
        yield text


@pytest.mark.parametrize(
    "settings", [JoinSettings(4, 85), JoinSettings(2, 80, region_documents=24)], ids=str
)
def test_components_match_brute_force(spark, settings):
    passage = generate_text(1, 90)
    texts = [replace_random_words(passage, seed, seed % 4) for seed in range(70)]
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(2, 40, 3)]
    texts += [
        *make_edit_chain(generate_text(50, 60), 50),
        *(generate_text(seed, 30) for seed in range(60, 90)),
    ]
    texts += [
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a " * 50,
        "a " * 9,
        passage.upper(),
    ]
    random.Random(0).shuffle(texts)
    result = similarity_components(make_documents_df(spark, texts), settings)
    assert sorted(map(tuple, result.collect())) == brute_force_clusters(texts, settings)


@pytest.mark.parametrize("seed", range(12))
def test_find_links_emits_each_similar_pair_exactly_once(seed):
    rng = random.Random(seed)
    min_percent = (50, 80, 90, 100)[seed % 4]
    starts = [rng.randrange(300) for _ in range(250)]
    sets = [set(range(start, start + rng.randint(30, 45))) for start in starts]
    sides = np.array(
        rng.choices(
            [voronoi.LEFT, voronoi.RIGHT] if seed % 3 else [voronoi.BOTH], k=250
        )
    )
    batches = voronoi.find_links(pa.array(list(map(sorted, sets))), sides, min_percent)
    expected = [
        (i, j)
        for i, j in find_similar_pairs(sets, min_percent)
        if seed % 3 == 0 or sides[i] != sides[j]
    ]
    assert (
        sorted(tuple(sorted(pair)) for links in batches for pair in links.T.tolist())
        == expected
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    base_text = generate_text(1, 200)
    settings = JoinSettings(region_documents=16)
    texts = [replace_random_words(base_text, seed, 1) for seed in range(150)] + [
        base_text
    ] * 3
    monkeypatch.setattr(jaccard_join, "_split_evenly", None)
    result = similarity_components(make_documents_df(spark, texts), settings)
    assert {(row.component_id, row.n_links) for row in result.collect()} == {(0, 152)}


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of candidate pairs across all tiles for each tight-region pass."""
    counts, link_tiles = [], tight_regions._link_tiles

    def link_tiles_spy(tiles, gain):
        is_probe = col("is_probe")
        n_pairs = (count_if(is_probe) * count_if(~is_probe)).alias("n_pairs")
        tile_sizes = tiles.groupBy(*tight_regions._TILE).agg(n_pairs)
        counts.append(sum(tile.n_pairs for tile in tile_sizes.collect()))
        return link_tiles(tiles, gain)

    monkeypatch.setattr(tight_regions, "_link_tiles", link_tiles_spy)
    return counts


def test_loose_near_duplicates_are_grouped_exactly_with_pair_pruning(
    spark, compared_pairs
):
    base_text = generate_text(1, 200)
    settings = JoinSettings(region_documents=128)
    texts = [
        replace_random_words(base_text, seed, 3 if seed % 50 else 5)
        for seed in range(1200)
    ]
    actual = similarity_groups(make_documents_df(spark, texts), settings).collect()
    assert sorted(map(tuple, actual)) == [
        row[:3] for row in brute_force_clusters(texts, settings)
    ]
    assert 0 < sum(compared_pairs) < len(texts) ** 2 / 4


def test_tight_regions_have_no_missing_or_spurious_connections(spark):
    rng, members = random.Random(5), []
    for region in range(24):
        sides = [voronoi.LEFT, voronoi.RIGHT] if region % 2 else [voronoi.BOTH]
        centre = set(range(region // 2 * 5))
        n_changes = 2 + region % 5
        for _ in range(rng.choice([2, 3, 60, 90])):
            changes = rng.sample(range(len(centre) + 8), n_changes + rng.randrange(3))
            shingles = sorted(centre ^ set(changes)) or [0]
            assignment = {
                "region": str(region),
                "side": rng.choice(sides),
                "doc_id": len(members),
            }
            members.append(
                assignment | {"n_shingles": len(shingles), "shingles": shingles}
            )
    schema = "region string, side int, doc_id bigint, n_shingles bigint, shingles array<bigint>"
    with Scratch(spark) as scratch:
        limits = tight_regions.TileLimits(sets=25, elements=100)
        edges = tight_regions.connect(
            create_small_df(spark, members, schema), 80, limits, scratch
        )
        labels = voronoi.label_connected_components(
            len(members), np.array(edges.collect()).T
        )

    links = find_similar_pairs([set(member["shingles"]) for member in members], 80)
    links = [(i, j) for i, j in links if members[i]["region"] == members[j]["region"]]
    sides = [member["side"] for member in members]
    required_links = [
        (i, j) for i, j in links if sides[i] == voronoi.BOTH or sides[i] != sides[j]
    ]
    reference_labels = voronoi.label_connected_components(
        len(members), np.array(links).T
    )
    assert len(required_links) > 500 and all(
        labels[i] == labels[j] for i, j in required_links
    )
    assert (
        len(set(reference_labels)) > 100
        and (reference_labels[labels] == reference_labels).all()
    )


def test_finds_component_roots_of_long_shuffled_path(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges = [
        {"node": a, "other": b} for a, b in [*zip(nodes, nodes[1:]), (70, 71), (80, 80)]
    ]
    with Scratch(spark) as scratch:
        roots = find_component_roots(
            create_small_df(spark, edges, "node bigint, other bigint"), scratch
        )
        actual = dict(roots.select("node", "root").collect())
        assert actual == dict.fromkeys(range(1, 60), 0) | {71: 70}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    short_text = generate_text(2, 12)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (3, "other"),
        (None, short_text),
        (5, short_text),
    ]
    edge_cases += [
        (6, long_text),
        (7, replace_random_words(long_text, 0, 50)),
        (8, f"{short_text} tie here"),
    ]
    edge_cases += [
        (None, generate_text(3, 90)),
        (None, generate_text(3, 90)),
        (None, replace_random_words(generate_text(3, 90), 0, 1)),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, edge_cases), "region", "n_shingles", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        1,
        2,
        3,
        3,
        6,
        None,
    ]
    assert similarity_components(docs.limit(0)).count() == 0
