"""Tests for the scorecard and the planning reports."""

from collections import Counter
from functools import cache
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, when

from gridtriage.functions.scores import FACTORS
from gridtriage.reports import queries, ranking, sql
from gridtriage.reports.dominance import compute_dominance_layers
from gridtriage.session import small_frame
from tests.support import (
    assert_matches_sql,
    row_multiset,
    get_sample_dir,
    make_query_sql_params,
)


@pytest.mark.parametrize("query, expected", make_query_sql_params(queries, sql))
def test_report_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_review_sample_is_stratified_unbiased_and_deterministic(spark):
    equip = col("id").alias("equip")
    band = when(equip < 10_000, 2).when(equip < 10_021, 3).when(equip == 10_021, 4)
    fleet_df = spark.range(10_062).select(
        equip, band.alias("band"), band.alias("criticality_score")
    )
    sample = ranking.draw_review_sample(fleet_df).collect()

    assert Counter((row.band, row.band_size, row.sample_weight) for row in sample) == {
        (2, 10_000, 20.0): 500,
        (3, 21, 10.5): 2,
        (4, 1, 1.0): 1,
        (None, 40, 20.0): 2,
    }
    assert len({row.equip for row in sample}) == len(sample)
    assert 200 <= sum(row.equip < 5_000 for row in sample) <= 300
    assert row_multiset(
        ranking.draw_review_sample(fleet_df.repartition(7))
    ) == row_multiset(sample)
    assert row_multiset(ranking.draw_review_sample(fleet_df, seed=1)) != row_multiset(
        sample
    )


def test_review_sample_contains_five_percent_of_each_band(spark):
    data_dir = get_sample_dir("sf0.01")
    fleet = row_multiset(
        queries.load_scorecard(spark, data_dir).select(
            "equip", "band", "criticality_score"
        )
    )
    sample = queries.review_sample(spark, data_dir).collect()
    assert row_multiset(row[:3] for row in sample) <= fleet
    band_sizes = Counter(band for _, band, _ in fleet)
    sample_sizes = Counter((row.band, row.band_size) for row in sample)
    assert sample_sizes == {
        (band, size): ceil(size / 20) for band, size in band_sizes.items()
    }


def test_dominance_layers_are_exact_for_out_of_range_ratings(spark):
    rng = Random(0)
    fleet = [tuple(rng.choices([None, *range(-3, 12)], k=4)) for _ in range(150)]
    profiles = [tuple(factor or 0 for factor in factors) for factors in fleet]

    @cache
    def compute_layer(profile: tuple) -> int:
        dominators = [
            p
            for p in profiles
            if p != profile and all(a >= b for a, b in zip(p, profile))
        ]
        return 1 + max(map(compute_layer, dominators), default=0)

    schema = ", ".join(f"{name} int" for name in ("equip", *FACTORS))
    scorecard_df = small_frame(
        spark, [(n, *factors) for n, factors in enumerate(fleet)], schema
    )
    expected = [
        (n, *factors, compute_layer(profiles[n])) for n, factors in enumerate(fleet)
    ]
    assert row_multiset(compute_dominance_layers(scorecard_df)) == row_multiset(
        expected
    )
