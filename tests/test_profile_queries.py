"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import records, rows, run_sql
from tickmood.queries import profiles
from tickmood.queries.bars_sql import VALID_TRADES
from tickmood.queries.sql_parts import NEWS
from tickmood.queries.text_sql import CLEAN_ARTICLES, explode_terms_sql

pytestmark = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])


def assert_near_quantile(sorted_values, value, quantile):
    assert value in sorted_values
    assert bisect_right(sorted_values, value) >= (quantile - 0.001) * len(sorted_values)
    assert bisect_left(sorted_values, value) <= (quantile + 0.001) * len(sorted_values)


@pytest.mark.parametrize("query", [profiles.approx_split_cutoff])
def test_split_cutoff(result, data_dir):
    times_by_symbol = dict(
        rows(
            run_sql(
                f"SELECT symbol, list(time ORDER BY time) FROM {VALID_TRADES} GROUP BY 1",
                data_dir,
            )
        )
    )
    assert result.num_rows == len(times_by_symbol)
    for symbol, n_trades, cutoff, n_train, n_test in rows(result):
        assert_near_quantile(times_by_symbol[symbol], cutoff, 0.75)
        assert n_train == bisect_right(times_by_symbol[symbol], cutoff)
        assert n_trades == n_train + n_test == len(times_by_symbol[symbol])


@pytest.mark.parametrize("query", [profiles.approx_price_quantiles])
def test_price_quantiles(result, data_dir):
    sql = f"SELECT symbol, trade_date, list(price ORDER BY price) FROM {VALID_TRADES} GROUP BY ALL"
    prices_by_symbol_day = {
        (symbol, day): prices for symbol, day, prices in rows(run_sql(sql, data_dir))
    }
    assert result.num_rows == len(prices_by_symbol_day)
    for row in records(result):
        prices = prices_by_symbol_day[row["symbol"], row["day"]]
        assert (row["n_trades"], row["low"], row["high"]) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for column, quantile in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            assert_near_quantile(prices, row[column], quantile)


@pytest.mark.parametrize("query", [profiles.approx_frequent_terms])
def test_frequent_terms(result, data_dir):
    exact_counts = dict(
        rows(
            run_sql(
                f"SELECT term, count(*) FROM {explode_terms_sql(f'({CLEAN_ARTICLES})')} GROUP BY 1",
                data_dir,
            )
        )
    )
    total = sum(exact_counts.values())
    assert {
        term for term, count in exact_counts.items() if count >= 0.001 * total
    } <= set(result["term"].to_pylist())
    for term, est_count, total_terms in rows(result):
        assert total_terms == total
        assert exact_counts[term] >= 0.0008 * total
        assert abs(est_count - exact_counts[term]) <= 0.0002 * total


@pytest.mark.parametrize("query", [profiles.approx_distinct_stories])
def test_distinct_stories(result, data_dir):
    sql = f"""
        SELECT period, count(*), count(DISTINCT (source, title, date_time)), count(DISTINCT source)
        FROM (
            SELECT *, unnest([strftime(date_time, '%Y-%m-%d'), strftime(date_time, '%Y-%m'), 'all']) AS period
            FROM {NEWS} WHERE date_time IS NOT NULL)
        GROUP BY period"""
    for estimated, exact in zip(
        rows(result), rows(run_sql(sql, data_dir)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
