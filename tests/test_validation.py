"""Validation of landed batches: missing columns, too few rows, null keys, bad dates."""

import tempfile

import pytest
from pyspark.sql import functions as F
from caseflow.sources.event_log import validate_event_log
from caseflow.sources.tickets import validate_ticket_exports

from fixtures import loop_log, twelve_tickets


def checks(df, key):
    return {(r[key], r["check"]): (r["observed"], r["passed"]) for r in df.collect()}


def test_event_log_checks_per_source(spark):
    log = loop_log(spark).unionByName(loop_log(spark, "tiny").where("event_id <= 3"))
    log = log.withColumn("case_id", F.when(F.col("event_id") == 1, None).otherwise(F.col("case_id")))
    got = checks(validate_event_log(log), "source")
    assert got[("test", "min_rows")] == (22, True)
    assert got[("tiny", "min_rows")] == (3, False)
    assert got[("test", "null_case_id")] == (1, True)
    assert got[("tiny", "null_case_id")] == (1, True)
    assert got[("test", "missing_columns")] == (0, True)
    missing = checks(validate_event_log(log.drop("activity")), "source")
    assert missing[("test", "missing_columns")] == (1, False)


def test_ticket_export_checks_per_file(spark):
    got = checks(validate_ticket_exports(twelve_tickets(spark)), "export_file")
    f = "tickets_2024-02-07.csv"
    assert got[(f, "min_rows")] == (12.0, True)
    assert got[(f, "bad_date_created")] == (8.33, False)
    assert got[(f, "null_date_resolved")] == (2.0, True)
    assert got[(f, "null_ticket_id")] == (0.0, True)
    no_priority = checks(validate_ticket_exports(twelve_tickets(spark).drop("priority")), "export_file")
    assert no_priority[(f, "missing_columns")] == (1.0, False)
