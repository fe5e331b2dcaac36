"""Test the segmented window operators against plain Python, using groups large enough to span multiple segments."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import count, count_if, expr, spark_partition_id

from spendloom.operators.ordered import OrderedGroups, number_rows
from tests.builders import make_df
from tests.comparing import collect_rows

SCHEMA = "team string, at timestamp_ntz, id bigint, value int"


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture(scope="module")
def events():
    """Return sorted events for two large teams and many small ones, with null or microsecond-spaced timestamps."""
    rng = random.Random(5)

    def make_event(event_id):
        team = rng.choice(["hot", 'also "hot"\n', f"t{rng.randrange(500)}", None])
        timestamp = datetime(2024, 1, 1) + timedelta(microseconds=rng.randrange(40))
        return (
            team,
            timestamp if rng.random() < 0.8 else None,
            event_id,
            rng.randint(-5, 9),
        )

    return sorted(map(make_event, range(6000)), key=nulls_first)


def group_events_by_team(events):
    return [
        list(team_events)
        for _, team_events in groupby(events, key=lambda event: event[0])
    ]


def test_running_totals_cross_segment_boundaries(spark, events):
    teams_df = make_df(
        spark, "team string", *{team for team, *_ in events if team != "t7"}
    )
    totals_df = OrderedGroups(
        make_df(spark, SCHEMA, *events), ["team"], ["at", "id"]
    ).running_total(teams_df, "value", "total")
    expected = [
        (event[2], total)
        for team_events in group_events_by_team(events)
        for event, total in zip(
            team_events, accumulate(event[3] for event in team_events)
        )
        if event[0] not in (None, "t7")
    ]
    assert collect_rows(totals_df, "id", "total") == sorted(expected)


def test_with_next_crosses_segments_but_not_groups(spark, events):
    result_df = OrderedGroups(
        make_df(spark, SCHEMA, *events), ["team"], ["at", "id"]
    ).with_next("next")
    expected = [
        (event[2], next_event[1:3] if next_event else None)
        for team_events in group_events_by_team(events)
        for event, next_event in zip(team_events, [*team_events[1:], None])
    ]
    assert dict(result_df.select("id", "next").collect()) == dict(expected)


def test_ungrouped_window_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = OrderedGroups(spark.range(20_000), [], ["id"]).with_next("next")
    stats = (
        result_df.groupBy(spark_partition_id())
        .agg(count("*"), count_if(expr("next.id = id + 1")))
        .collect()
    )
    assert sum(consecutive_count for *_, consecutive_count in stats) == 19_999
    assert max(row_count for _, row_count, _ in stats) < 20_000 / 4


def test_rows_are_numbered_across_partitions_in_code_point_order(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    codes = [
        f"{prefix}{i}"
        for prefix in ("a", "B", "\uffee", "\U0001f600")
        for i in range(250)
    ]
    numbered_df = number_rows(
        make_df(spark, "code string", *codes), ["code"], "number", first=41
    )
    assert collect_rows(numbered_df, "number", "code") == list(
        enumerate(sorted(codes), start=41)
    )
