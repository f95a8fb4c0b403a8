"""Tests for the Bloom filter, which may return false positives but never false negatives."""

import pytest

from costloom.operators import sieves


def names(spark, *bounds):
    return spark.range(*bounds).selectExpr("string(nullif(id, 0)) AS name")


def test_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = sieves.BloomFilter(names(spark, 2000))
    assert bloom_filter.passing(names(spark, 2000), ["name"]).count() == 2000
    false_positives, true_negatives = (
        df.count() for df in bloom_filter.split(names(spark, 2000, 22_000), ["name"])
    )
    assert false_positives < 400 and false_positives + true_negatives == 20_000


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieves, "_MAX_BLOCKS", 2)
    assert (
        sieves.BloomFilter(names(spark, 2000))
        .passing(names(spark, 2000), ["name"])
        .count()
        == 2000
    )


def test_empty_filter_matches_nothing_and_rejects_mismatched_key_types(spark):
    bloom_filter = sieves.BloomFilter(names(spark, 0))
    assert [df.count() for df in bloom_filter.split(names(spark, 5), ["name"])] == [
        0,
        5,
    ]
    with pytest.raises(TypeError, match="same types"):
        bloom_filter.passing(spark.range(1), ["id"])
