"""Tests comparing approximate aggregates with exact results."""

from __future__ import annotations

from cinefold.jobs import upserts
from cinefold.plans.ratings import estimate_distinct_raters
from cinefold.queries import profiles, ratings
from cinefold.queries.statements import build_sql_statement
from cinefold.sources.inputs import read_input
from tests.comparison import connect

EXACT_RATERS_SQL = f"""
    SELECT grain, group_id, count(*), count(DISTINCT user_id)
    FROM (
        SELECT
            user_id,
            unnest(['film', 'year', 'total']) AS grain,
            unnest([movie_id, year(rated_on), NULL]) AS group_id
        FROM ({build_sql_statement("valid_ratings")})
    )
    GROUP BY grain, group_id"""


def assert_estimates(df, data_dir: str, sql: str) -> None:
    """Assert that, per two-column key, the count is exact and the distinct estimate is within 3% or 1."""
    expected = {row[:2]: row[2:] for row in connect(data_dir).sql(sql).fetchall()}
    actual = {row[:2]: row[2:] for row in df.collect()}
    assert actual.keys() == expected.keys()
    for key, (n_rows, n_distinct) in expected.items():
        assert actual[key][0] == n_rows
        assert abs(actual[key][1] - n_distinct) <= max(1, 0.03 * n_distinct)


def test_approx_distinct_raters(spark, sample_dir):
    assert_estimates(
        ratings.approx_distinct_raters(spark, sample_dir), sample_dir, EXACT_RATERS_SQL
    )


def test_sketches_merge_across_loads(spark, odd_dir, warehouse):
    ratings_df = read_input(spark, odd_dir, "ratings")
    for label, condition in [
        ("low", "rating < 3"),
        ("high", "rating >= 3"),
        ("low", "rating < 3"),
    ]:
        upserts.add_rater_sketches(ratings_df.filter(condition), warehouse, label)
    merged_df = estimate_distinct_raters(upserts.rater_sketch_table(warehouse).read())
    assert_estimates(merged_df, odd_dir, EXACT_RATERS_SQL)


def test_approx_field_cardinality(spark, odd_dir, sample_dir):
    exact_sql = f"""
        SELECT source, field, count(*), count(DISTINCT text)
        FROM (
            SELECT 'wiki_records' AS source, field, text
            FROM ({build_sql_statement("scraped_cells")})
            WHERE scrape = 'base' AND text IS NOT NULL
            UNION ALL
            SELECT 'film_metadata', field, text
            FROM film_metadata UNPIVOT (text FOR field IN (COLUMNS(* EXCLUDE row_no)))
        )
        GROUP BY source, field"""
    for data_dir in (odd_dir, sample_dir):
        assert_estimates(
            profiles.approx_field_cardinality(spark, data_dir), data_dir, exact_sql
        )


def test_feed_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, odd_dir, sample_dir
):
    exact_sql = f"""
        SELECT received_at::DATE, list(floor(epoch(received_at))::BIGINT - epoch_s)
        FROM ({build_sql_statement("valid_feed")})
        GROUP BY 1"""
    for data_dir in (odd_dir, sample_dir):
        delays_by_day = dict(connect(data_dir).sql(exact_sql).fetchall())
        for row in ratings.approx_feed_delay(spark, data_dir).collect():
            delays = delays_by_day.pop(row.received_on)
            assert row.n_rows == len(delays)
            for quantile, estimate in zip(
                (0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)
            ):
                assert estimate in delays
                assert (
                    sum(delay < estimate for delay in delays)
                    <= quantile * len(delays) + 1
                )
                assert (
                    sum(delay <= estimate for delay in delays)
                    >= quantile * len(delays) - 1
                )
        assert not delays_by_day
