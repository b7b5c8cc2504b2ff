"""Tests for the fetch history operators against hand-computed results."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, timestamp_diff

from linkloom.operators.fetches import (
    link_changes,
    link_lifetimes,
    observations,
    find_gone_pages,
)
from linkloom.sources.tables import SCHEMAS
from tests.helpers import collect_rows, table
from tests.odd_tables import START

# (ID, page, outcome, links, hour). IDs are not chronological; they only break the tie at hour 3.
HISTORY = [
    (9, "a", "ok", ["x", "y", "x", None], 1),
    (9, "a", "ok", ["x", "y", "x", None], 1),
    (8, "a", "error", None, 2),
    (3, "a", "ok", ["y", "z"], 3),
    (4, "a", "gone", ["ignored"], 3),
    (2, "a", "ok", None, 4),
    (1, "a", "ok", ["x"], 5),
    (5, "back", "gone", None, 1),
    (6, "back", "ok", None, 2),
    (7, "lost", "gone", None, 1),
    (0, "lost", "error", None, 2),
]


@pytest.fixture
def fetches(spark):
    rows = [(*row, START + timedelta(hours=hour), START) for *row, hour in HISTORY]
    return table(spark, SCHEMAS["page_fetches"], rows)


def hours_since_start(column: str):
    return timestamp_diff("HOUR", lit(START), column)


def test_successful_fetch_clears_gone_status(fetches):
    assert collect_rows(
        find_gone_pages(fetches).select("page", hours_since_start("checked_at"))
    ) == [("lost", 1)]


def test_reappearing_link_starts_new_validity_interval(fetches):
    lifetimes = link_lifetimes(fetches).select(
        "dst", hours_since_start("valid_from"), hours_since_start("valid_to")
    )
    assert sorted(collect_rows(lifetimes)) == [
        ("x", 1, 3),
        ("x", 5, None),
        ("y", 1, 3),
        ("z", 3, 3),
    ]


def test_link_changes_skip_fetches_without_link_data(fetches):
    changes = link_changes(observations(fetches)).filter("page = 'a'").drop("page")
    assert sorted(collect_rows(changes)) == [
        (1, 4, 1, 0),
        (3, 9, 1, 1),
        (4, 3, 0, 2),
        (9, None, 2, 0),
    ]
