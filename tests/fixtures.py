"""Small hand-made inputs with known answers (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TICKET_COLUMNS = (
    "ticket_id string, export_file string, date_created string, date_resolved string, category string, "
    "subcategory string, priority string, status string, assigned_team string, escalated boolean, "
    "resolution_time_hrs double, description string"
)

# Twelve tickets: ties, a padded category, an escalation after resolution, open
# tickets, an unparseable resolution date, an unknown priority, no team, and a
# row whose creation date cannot be parsed.
TWELVE_TICKETS = [
    ("T01", "01/02/2024 09:00", "01/02/2024 13:00", "Software", "Bug", "High", "Resolved", "Team_A", False, 4.0),
    ("T02", "01/02/2024 10:00", "02/02/2024 10:00", "Software", "Bug", "Low", "Resolved", "Team_A", False, 24.0),
    ("T03", "02/02/2024 09:00", "04/02/2024 09:00", "Hardware", "Disk", "Medium", "Resolved", "Team_B", False, 48.0),
    ("T04", "02/02/2024 11:00", "05/02/2024 11:00", "Network", "VPN", "Critical", "Resolved", "Team_C", False, 72.0),
    ("T05", "03/02/2024 09:00", "03/02/2024 09:00", "HR", "Leave", "Low", "Resolved", "Team_B", False, 0.0),
    ("T06", "03/02/2024 12:00", "03/02/2024 18:00", " Software ", "Login", "High", "Resolved", "Team_A", True, 6.0),
    ("T07", "04/02/2024 08:00", "04/02/2024 09:00", "Network", "VPN", "Critical", "Resolved", "Team_C", True, 1.0),
    ("T08", "05/02/2024 08:00", "05/02/2024 08:30", "Hardware", "Disk", "High", "Resolved", "Team_B", True, 0.5),
    ("T09", "05/02/2024 23:00", None, "Software", "Bug", "Medium", "On Hold", "Team_A", True, 60.0),
    ("T10", "06/02/2024 09:00", None, "HR", "Leave", "Low", "Open", "Team_B", False, None),
    ("T11", "06/02/2024 10:00", "soon", "Access", "Badge", "Urgent", "Pending", None, False, 3.0),
    ("T12", "unknown", "07/02/2024 10:00", "Security", "Phish", "High", "Resolved", "Team_C", False, 5.0),
]


def twelve_tickets(spark: SparkSession, export_file: str = "tickets_2024-02-07.csv") -> DataFrame:
    rows = [(r[0], export_file, *r[1:], None) for r in TWELVE_TICKETS]
    return spark.createDataFrame(rows, TICKET_COLUMNS)


LOG_COLUMNS = (
    "event_id long, source string, case_id string, activity string, event_time timestamp, resource string, "
    "priority string, category string, attrs string, ingested_at timestamp"
)

# Six cases with loops and branches; events ten minutes apart.
LOOP_TRACES = {
    "c1": "abcd",
    "c2": "abcd",
    "c3": "acbd",
    "c4": "abbd",
    "c5": "abcbd",
    "c6": "a",
}


def loop_log(spark: SparkSession, source: str = "test") -> DataFrame:
    start = dt.datetime(2024, 3, 4, 9, 0)
    rows = []
    event_id = 0
    for case, trace in LOOP_TRACES.items():
        for i, act in enumerate(trace):
            event_id += 1
            t = start + dt.timedelta(minutes=10 * i)
            rows.append((event_id, source, case, act, t, "r", None, None, None, t))
    return spark.createDataFrame(rows, LOG_COLUMNS)
