import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from coverlake.llm import arrays, signature_tree
from coverlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from coverlake.llm.signature_tree import TreeLevel, SignatureTree
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import in_order, tuples


def shingles(text: str | None) -> frozenset:
    words = corpora.split_words(corpora.ascii_lower(text))
    starts = range(max(len(words) - 4, bool(words)))
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def links(sets: dict, threshold_pct: int = 80) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def brute_force(rows: list[tuple], threshold_pct: int = 80) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in links(sets, threshold_pct):
        low, high = sorted((group_ids[a], group_ids[b]))
        group_ids = {
            doc_id: low if group_id == high else group_id
            for doc_id, group_id in group_ids.items()
        }
    sizes = Counter(group_ids.values())
    return in_order((d, len(sets[d]), group_ids[d], sizes[group_ids[d]]) for d in sets)


def corpus() -> list[tuple]:
    """Build near duplicates, an edit chain, exact copies, a shared passage and threshold cases."""
    rng = random.Random(3)
    base = prose(rng, 150)
    passage = prose(rng, 80)
    chain = [prose(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    unique_words = [f"w{n}" for n in range(104)]
    texts = (
        [apply_random_edits(rng, base, rng.randrange(1, 5)) for _ in range(120)]
        + chain
        + chain[:3]
    )
    texts += [f"{passage} {prose(rng, rng.randrange(5, 40))}" for _ in range(40)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "É",
        "é",
        chain[0].upper(),
    ]
    texts += [long_text := prose(rng, 20_000), apply_random_edits(rng, long_text, 100)]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


def build_signature_tree(sets: list[set]) -> SignatureTree:
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.array([token for token_set in sets for token in token_set])
    return SignatureTree(arrays.lengths_to_offsets(sizes), tokens, sizes)


@pytest.mark.parametrize("bits_per_token", [1, 16])
def test_traversal_finds_all_similar_pairs_regardless_of_bitmap_width(
    monkeypatch, bits_per_token
):
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", bits_per_token)
    rng = random.Random(0)
    cluster_tokens = [rng.sample(range(3_000), 30) for _ in range(12)]
    sets = [
        set(rng.sample(rng.choice(cluster_tokens), rng.randrange(22, 31)))
        for _ in range(300)
    ]
    assert sorted(build_signature_tree(sets).links(80)) == links(dict(enumerate(sets)))


@pytest.mark.parametrize("family_size", [4, 2_000])
def test_traversal_prunes_most_comparisons(monkeypatch, family_size):
    comparison_counts = []
    original_may_link = TreeLevel.may_link

    def may_link_spy(level, threshold_pct, a, b):
        comparison_counts.append(len(a))
        return original_may_link(level, threshold_pct, a, b)

    monkeypatch.setattr(TreeLevel, "may_link", may_link_spy)
    sets = [
        {*range(n // family_size * 50, n // family_size * 50 + 50)}
        for n in range(2_000)
    ]
    spanning_edges = list(build_signature_tree(sets).links(80, np.arange(2_000)))
    assert len(spanning_edges) == 2_000 - 2_000 // family_size
    assert sum(comparison_counts) < 2_000**2 / 2 / 20


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(shard_weight=900, block_bytes=9_000),
        SimilarityConfig(percent=50),
    ],
    ids=["light trees", "trees of many shards", "half"],
)
def test_groups_match_brute_force(spark, similarity):
    groups = find_near_duplicate_groups(documents(spark, corpus()), similarity)
    assert tuples(groups) == brute_force(corpus(), similarity.percent)


def test_similar_pairs_match_brute_force(spark):
    pairs, members = find_similar_pairs(
        documents(spark, corpus()), SimilarityConfig(shard_weight=8_000)
    )
    set_id_by_doc = dict(members.collect())
    expected = {
        (*sorted((set_id_by_doc[a], set_id_by_doc[b])), overlap)
        for a, b, overlap in links(
            {doc_id: shingles(text) for doc_id, text in corpus()}
        )
        if set_id_by_doc[a] != set_id_by_doc[b]
    }
    assert tuples(pairs.drop("union")) == in_order(expected)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b c"),
        (7, "A b c"),
        (7, "A b c"),
        (None, "d"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert tuples(find_near_duplicate_groups(docs)) == in_order(
        [
            (None, 1, 7, 3),
            (7, 1, 7, 3),
            (7, 1, 7, 3),
            (None, 1, None, 1),
            (3, 0, 3, 1),
            (4, 0, 4, 1),
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert tuples(deduplicated.select("doc_id", "text")) == in_order(rows[2:])


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert [df.count() for df in find_similar_pairs(documents(spark, []))] == [0, 0]
