"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tickmood.queries import bars, news, reports, series, store, text


@pytest.fixture
def plan_of(spark, data_dirs, capsys, configure):
    """Return a function that captures a query's physical plan as if its tables were too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(query):
        query(spark, data_dirs["sample"]).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(set(re.findall(r"Exchange (?:hash|range)partitioning.*", plan)))


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (text.clean_training_text, 0),
        (text.holdout_split, 0),
        (text.term_count_vectors, 0),
        (news.evaluate_supplied_sentiment, 0),
        (news.score_sentiment_supplied, 1),
        (bars.hourly_trade_bars, 1),
        (store.daily_prices_local_zone, 1),
        (reports.dashboard_cards, 2),
        (series.lag_training_windows, 2),
        (series.retraining_windows, 2),
        (series.evaluate_fixed_forecasters, 2),
        (series.recursive_week_forecast, 2),
        (news.attach_price_move, 2),
        (reports.market_overview, 3),
        (reports.sentiment_price_correlation, 3),
    ],
)
def test_plan_limits_shuffles_and_avoids_cross_joins_and_row_wise_udfs(
    plan_of, query, most_shuffles
):
    plan = plan_of(query)
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    "query", [reports.intraday_report, reports.daily_report, reports.market_overview]
)
def test_report_range_filters_are_pushed_down_to_every_scan(plan_of, query):
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan_of(query))
    assert pushed_filters and all(
        "GreaterThanOrEqual" in filters and "LessThan" in filters
        for filters in pushed_filters
    )


def test_overview_scans_each_table_once_and_prunes_text_columns(plan_of):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of(reports.market_overview))
    assert len(read_schemas) == 2
    assert "struct<date_time:timestamp,sentiment:string>" in read_schemas


def test_latest_records_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(reports.intraday_report))


@pytest.mark.parametrize("query", [bars.bar_feed_gaps, series.archive_day_runs])
def test_each_document_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json(") == 1
