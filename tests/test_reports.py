"""Tests for behavior of the short reports that unordered row comparisons don't cover."""

from datetime import datetime
from decimal import Decimal

from costloom.queries import fields, lookups, summaries, summaries_sql
from tests.support import to_multiset, column, line, run_sql, write_tables


def test_price_list_is_sorted(spark, awkward_dir):
    _, expected = run_sql(awkward_dir, summaries_sql.PRICE_LIST)
    assert list(map(tuple, summaries.price_list(spark, awkward_dir).collect())) == list(
        expected
    )


def test_master_comparison_uses_shuffled_hash_join(spark, small_dir, capsys):
    lookups.masters_side_by_side(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_lines_with_null_sheet_key_are_not_duplicates(spark, tmp_path):
    lines = [
        line(nbr=1),
        line(nbr=2),
        line(nbr=3, price=2),
        line(nbr=4, date=None),
        line(nbr=5, date=None),
    ]
    assert to_multiset(
        summaries.repeated_lines(spark, write_tables(tmp_path, pri=lines)),
        "first_nbr",
        "copies",
    ) == {(1, 2): 1}


def test_report_includes_timestamp_and_counts_relative_to_it(spark, small_dir):
    report_df = summaries.lines_created_by_now(
        spark, small_dir, now=datetime(2026, 1, 1)
    )
    assert (report_df.columns, to_multiset(report_df)) == run_sql(
        small_dir, summaries_sql.LINES_CREATED_BY_NEW_YEAR
    )
    assert not report_df.filter("past_lines > 0 AND future_lines > 0").isEmpty()

    (started_at,) = spark.sql("SELECT localtimestamp()").first()
    (checked_at,) = {
        row.checked_at
        for row in summaries.lines_created_by_now(spark, small_dir).collect()
    }
    assert started_at <= checked_at <= spark.sql("SELECT localtimestamp()").first()[0]


def test_delays_count_millisecond_boundaries_crossed(spark, tmp_path):
    micros = [(999, 1000), (0, 999)]
    timestamps = [
        (datetime(2026, 6, 1, 8, 0, 0, start), datetime(2026, 6, 1, 8, 0, 2, end))
        for start, end in micros
    ]
    lines = [
        line(newdate=created, confirmdate=confirmed)
        for created, confirmed in [*timestamps, timestamps[0][::-1]]
    ]
    delays = column(
        fields.confirmation_delays(spark, write_tables(tmp_path, pri=lines)),
        "delay_sec",
    )
    assert delays == [Decimal("2.001"), 2, Decimal("-2.001")]
