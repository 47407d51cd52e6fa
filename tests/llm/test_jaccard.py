"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from takebook.llm.corpus import document_bytes
from takebook.llm.jaccard import (
    _build_candidate_sets,
    _SimilarityJoin,
    near_duplicate_groups,
    remove_near_duplicates,
    similar_pairs,
)
from takebook.llm.prefix_tree import PrefixTree, TokenSet
from takebook.llm.shingles import find_isolated_documents
from takebook.sources.storage import ScratchWorkspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    assign_doc_ids,
    generate_text,
    make_docs_df,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 2**9), st.integers(0, 2)), max_size=40),
    st.integers(1, 100),
)
def test_prefix_tree_matches_brute_force(set_specs, threshold_pct):
    token_sets = [
        TokenSet(set_id, tokens.bit_count() + num_unshared, tokens)
        for set_id, (tokens, num_unshared) in enumerate(set_specs)
    ]
    tree = PrefixTree(threshold_pct)
    for probe in token_sets:
        sizes = [
            ((probe.tokens & other.tokens).bit_count(), probe.size + other.size)
            for other in token_sets[: probe.number]
        ]
        expected = [
            set_id
            for set_id, (overlap, total) in enumerate(sizes)
            if 100 * overlap >= threshold_pct * (total - overlap)
        ]
        assert sorted(tree.similar(probe)) == expected
        tree.add(probe)


def make_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_near_duplicates(
    texts: dict, width: int, threshold_pct: int
) -> tuple[dict, list, dict]:
    shingles = {doc_id: make_shingles(texts[doc_id], width) for doc_id in sorted(texts)}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return (
        shingles,
        edges,
        {
            doc_id: (len(shingles[doc_id]), min(components[doc_id]))
            for doc_id in shingles
        },
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["x", "y"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_corpus() -> dict:
    rng, texts = random.Random(8), []
    for _ in range(25):
        base = generate_text(rng, rng.randint(10, 200))
        texts += [
            base,
            *(
                apply_random_edits(rng, base, rng.randint(0, 6))
                for _ in range(rng.randint(0, 4))
            ),
        ]
    cluster_base = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts += [
        *edit_chain,
        *(apply_random_edits(rng, cluster_base, rng.randint(2, 4)) for _ in range(90)),
        cluster_base[:400],
        cluster_base[300:].upper(),
    ]
    unique_words = [f"w{i}" for i in range(23)]
    boundary_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:20]),
        " ".join(unique_words[4:]),
    ]
    return assign_doc_ids(
        [
            *texts,
            *boundary_texts,
            "a " * 900,
            "a " * 9,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(4, 85, 1 << 17), (4, 85, 8000), (2, 50, 12000)],
)
def test_near_duplicate_groups_match_brute_force(
    sprawling_spark, width, percent, block_shingles
):
    texts = make_corpus()
    groups_df = near_duplicate_groups(
        make_docs_df(sprawling_spark, texts), width, percent, block_shingles
    )
    assert (
        collect_by_doc_id(groups_df, "n_shingles", "component_id")
        == brute_force_near_duplicates(texts, width, percent)[2]
    )


def test_pairs_and_membership_match_brute_force(spark):
    texts = make_corpus()
    shingles, edges, _ = brute_force_near_duplicates(texts, 5, 80)
    representatives = {
        doc_id: (
            min(
                other_id
                for other_id in shingles
                if shingles[other_id] == shingles[doc_id]
            )
            if shingles[doc_id]
            else doc_id
        )
        for doc_id in shingles
    }
    pairs, membership = similar_pairs(make_docs_df(spark, texts), block_shingles=8000)
    assert collect_by_doc_id(membership, "representative") == representatives
    assert sorted(pairs.collect()) == [
        (a, b) for a, b in edges if representatives[a] == a and representatives[b] == b
    ]


def test_prunes_isolated_documents_before_join(spark):
    rng = random.Random(9)
    footer = generate_text(rng, 30)
    texts = document_bytes(
        make_docs_df(
            spark,
            {doc_id: f"{generate_text(rng, 400)} {footer}" for doc_id in range(50)},
        )
    )
    assert find_isolated_documents(texts, 5, 80).count() == 50


def test_prunes_documents_similar_only_to_their_exact_duplicates(spark):
    rng = random.Random(11)
    originals = [generate_text(rng, 400) for _ in range(20)]
    texts = dict(enumerate([*originals, *originals, f"{originals[0]} more"]))
    with ScratchWorkspace(spark, "copies") as workspace:
        membership, candidate_sets = _build_candidate_sets(
            document_bytes(make_docs_df(spark, texts)), 4, 85, workspace
        )
        assert collect_by_doc_id(membership, "representative") == {
            doc_id: doc_id % 20 for doc_id in range(40)
        } | {40: 40}
        assert collect_by_doc_id(candidate_sets, "n_shingles").keys() == {0, 40}


def test_large_near_duplicate_cluster_skips_cross_block_comparisons(spark):
    words = generate_text(random.Random(10), 60).split()
    variants = {
        doc_id: " ".join(
            [*words[: doc_id % 60], f"own{doc_id}", *words[doc_id % 60 + 1 :]]
        )
        for doc_id in range(900)
    }
    docs = make_docs_df(spark, variants | {900: " ".join(words), 901: None})
    with mock.patch.object(_SimilarityJoin, "visits", side_effect=AssertionError):
        deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_by_doc_id(
        deduped_df, "component_id"
    ) == {0: "mine", 901: "mine"}


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_docs_df(spark, {})).collect() == []
