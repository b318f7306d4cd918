"""Ticket log reports on twelve hand-made tickets with known answers."""

import pytest
from pyspark.sql import functions as F

from caseflow.operators import cases
from caseflow.operators.features import case_features
from caseflow.sources.tickets import clean_ticket_rows, latest_ticket_rows, tickets_to_cases, tickets_to_events

from fixtures import twelve_tickets


@pytest.fixture(scope="module")
def ticket_log(spark):
    rows = clean_ticket_rows(latest_ticket_rows(twelve_tickets(spark))).cache()
    return tickets_to_events(rows).cache(), tickets_to_cases(rows).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_escalation_after_resolution_keeps_time_order(ticket_log):
    events, _ = ticket_log
    t08 = events.where(F.col("case_id") == "T08").orderBy("timestamp", "seq").collect()
    assert [r["activity"] for r in t08] == ["ticket opened", "ticket resolved", "ticket escalated"]
    assert [r["wait_time_mins"] for r in t08] == [None, 30.0, 30.0]


def test_open_tickets_get_a_status_event(ticket_log):
    events, _ = ticket_log
    acts = {r["case_id"]: r["activity"] for r in events.where(F.col("seq") == 3).collect()}
    assert acts == {"T09": "status: on hold", "T10": "status: open", "T11": "status: pending"}


def test_case_features_keep_positive_hours(ticket_log):
    events, case_table = ticket_log
    ids = {r["case_id"] for r in case_features(events, case_table).collect()}
    assert len(ids) == 9 and "T05" not in ids and "T10" not in ids
