"""Test connected components, set similarity, clustering and outlier scores against known results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_rows
from tideledger.operators.clustering import ConvergenceError, cluster_sets
from tideledger.operators.components import connected_components
from tideledger.operators.models import compute_outlier_scores
from tideledger.operators.similarity import similar_pairs


def create_membership_df(spark, sets):
    rows = [(owner, str(item)) for owner, items in enumerate(sets) for item in items]
    return create_df(spark, "owner int, item string", rows)


def test_long_chain_and_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    star_edges = [(500, leaf) for leaf in range(100, 400)]
    edges_df = create_df(
        spark, "a int, b int", [*pairwise(chain), *star_edges, *star_edges, (900, 900)]
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 500]
    ]
    assert collect_rows(connected_components(edges_df)) == Counter(expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)], ids=str)
def test_similar_pairs_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    base_sets = [
        set(rng.sample(range(size + 20), size)) for size in (1, 4, 5, 10, 30, 700)
    ]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(30), rng.choice([0, 0, 1, 2])))
        for _ in range(120)
    ]
    sets = [items for items in sets if items]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    pairs_df = similar_pairs(
        create_membership_df(spark, sets), "owner", "item", threshold, block_rows=4
    )
    assert collect_rows(pairs_df) == Counter(expected)


def test_cluster_sets_recovers_known_clusters(spark):
    rng = random.Random(0)
    labels = [owner % 4 for owner in range(400)]
    sets = [
        {"base", *rng.sample(range(20 * label, 20 * label + 12), 8)} for label in labels
    ]
    membership_df = create_membership_df(spark, sets)
    assignments = collect_rows(
        cluster_sets(membership_df, "owner", "item", 4),
        "owner",
        "cluster_id",
        "distance",
    )
    assert len({(labels[owner], cluster) for owner, cluster, _ in assignments}) == 4
    assert {cluster for _, cluster, _ in assignments} == {0, 1, 2, 3}
    rerun_df = cluster_sets(membership_df.repartition(3), "owner", "item", 4)
    assert collect_rows(rerun_df, "owner", "cluster_id", "distance") == assignments
    with pytest.raises(ConvergenceError):
        cluster_sets(membership_df, "owner", "item", 2, max_passes=1)


def test_rarest_value_has_highest_outlier_score(spark):
    rows = [(row_id, "usual", "usual") for row_id in range(20)] + [
        (20, "usual", "odd"),
        (21, None, None),
    ]
    features = {name: col(name) for name in ("cpu", "system")}
    scores_df = compute_outlier_scores(
        create_df(spark, "id int, cpu string, system string", rows), "id", features
    )
    assert collect_rows(scores_df.filter("score > 0"), "id", "top_feature") == {
        (20, "system"): 1
    }
    assert scores_df.count() == len(rows)
