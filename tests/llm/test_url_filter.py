"""Test URL filtering against blocklists and allowlists. All sites and entries are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from nadirkit.llm.url_filter import (
    split_url,
    build_validity_intervals,
    with_list_verdict,
)
from tests.llm.corpus import get_executed_plan
from tests.support.compare import assert_same_rows, collect_tuples

ENTRY_SCHEMA = "target string, list_name string, action string, listed_on date"
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def start_of_day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def test_split_url_normalises_host_and_path(spark):
    cases = {
        " HTTPS://user:pw@WWW.Bad.test.:8080//A/b/?q=/x#/y": (
            ["www", "bad", "test"],
            ["a", "b"],
        ),
        "http://good.test@bad.test": (["bad", "test"], []),
        "http://bad.test\\@good.test": (["bad", "test"], ["@good.test"]),
        "bad.test:80/p?u=http://x@y.test": (["bad", "test"], ["p"]),
        "//192.0.2.7/x": (["192.0.2.7"], ["x"]),
        "http://[2001:db8::1]:80/": (["[2001:db8::1]"], []),
        "": ([], []),
        None: (None, None),
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert collect_tuples(
        urls_df.select(split_url("url").alias("a")).select("a.*")
    ) == list(cases.values())


def test_builds_validity_intervals_from_list_entries(spark):
    actions = [
        (1, "remove"),
        (2, "block"),
        (2, "block"),
        (3, "BLOCK"),
        (5, "remove"),
        (7, "allow"),
    ]
    actions += [(9, "remove"), (9, "block")]
    rows = [("A.test/", "x", action, day(n)) for n, action in actions]
    rows += [("a.test", None, "block", day(4)), ("a.test", "x", "other", day(4))]
    rows += [(None, "x", "block", day(1)), ("b.test", "x", None, day(1))]
    rows += [("c.test", "x", "block", None)]
    intervals_df = build_validity_intervals(spark.createDataFrame(rows, ENTRY_SCHEMA))
    assert_same_rows(
        intervals_df.drop("n_labels", "n_segments"),
        [
            ("a.test", "x", day(2), day(5), True),
            ("a.test", "x", day(7), day(9), False),
            ("a.test", "x", day(9), None, True),
            ("a.test", None, day(4), None, True),
        ],
    )


def test_verdicts_match_sequential_replay_of_list_entries(spark):
    rng = random.Random(1)
    hosts = ["a.test", "m.a.test", "x.m.a.test", "aa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq", "/p/q/r"]
    action_priority = {"remove": 0, "allow": 1, "block": 2}
    entries = [
        tuple(
            map(
                rng.choice,
                (hosts[:2], paths[:3], "xy", range(2, 21), [*action_priority]),
            )
        )
        for _ in range(70)
    ]
    timestamps = [
        start_of_day(n) - timedelta(microseconds=k)
        for n in range(2, 23)
        for k in (0, 1)
    ]
    captures = [
        (host, path, fetched_at)
        for host in hosts
        for path in paths
        for fetched_at in timestamps
    ]
    captures += [captures[333]] * 500

    def build_expected_row(host: str, path: str, fetched_at: datetime) -> tuple:
        latest_actions = {}
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], action_priority[entry[4]])
        )
        for domain, prefix, list_name, listed_day, action in sorted_entries:
            matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{prefix}/"
            )
            if matches_url and start_of_day(listed_day) <= fetched_at:
                latest_actions[domain, prefix, list_name] = action
        active_rules = [
            (len(domain), len(prefix), action == "block", domain + prefix)
            for (domain, prefix, _), action in latest_actions.items()
            if action != "remove"
        ]
        *_, blocked, target = max(active_rules, default=(False, None))
        return f"http://{host}{path}", fetched_at, blocked, target, len(active_rules)

    expected = [build_expected_row(*capture) for capture in captures]
    captures_df = spark.createDataFrame([row[:2] for row in expected], CAPTURE_SCHEMA)
    rows = [
        (domain + prefix, list_name, action, day(n))
        for domain, prefix, list_name, n, action in entries
    ]
    entries_df = spark.createDataFrame(rows, ENTRY_SCHEMA)
    result_df = with_list_verdict(captures_df, entries_df)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "Nested")
    )
    assert {row[2] for row in expected if row[3]} == {True, False}
    columns = [*captures_df.columns, "blocked", "matched_target", "n_active"]
    assert_same_rows(result_df.select(columns), expected)


@pytest.mark.parametrize("n_entries", [0, 1])
def test_verdicts_handle_edge_cases_and_column_name_collisions(spark, n_entries):
    long_url = "http://" + "a." * 5000 + "test" + "/x" * 50_000
    rows = [
        (None, start_of_day(5)),
        ("", start_of_day(5)),
        ("http://a.test", None),
        (long_url, start_of_day(5)),
    ]
    captures_df = spark.createDataFrame(rows, CAPTURE_SCHEMA)
    captures_df = captures_df.selectExpr(
        "*", "1 AS visit", "2 AS salt", "3 AS `row.x`", "4 AS Blocked"
    )
    entries_df = spark.createDataFrame(
        [("a.test", "x", "block", day(1))] * n_entries, ENTRY_SCHEMA
    )
    unmatched = (False, None, None, None, None, 0)
    blocked = (True, "a.test", "x", day(1), None, 1)
    verdicts = [unmatched, unmatched, unmatched, blocked if n_entries else unmatched]
    expected = [(*row, 1, 2, 3, *verdict) for row, verdict in zip(rows, verdicts)]
    assert_same_rows(with_list_verdict(captures_df, entries_df), expected)
    assert collect_tuples(with_list_verdict(captures_df.limit(0), entries_df)) == []
