SELECT source, "check", severity, observed, passed FROM (
  SELECT source,
         [{'check': 'missing_columns', 'severity': 'error', 'observed': 0::BIGINT, 'passed': true},
          {'check': 'min_rows', 'severity': 'error', 'observed': count(*)::BIGINT, 'passed': count(*) >= 10},
          {'check': 'null_case_id', 'severity': 'warning', 'observed': count(*) FILTER (WHERE case_id IS NULL), 'passed': true},
          {'check': 'null_activity', 'severity': 'warning', 'observed': count(*) FILTER (WHERE activity IS NULL), 'passed': true},
          {'check': 'null_event_time', 'severity': 'warning', 'observed': count(*) FILTER (WHERE event_time IS NULL), 'passed': true}
         ] AS checks
  FROM log_events GROUP BY source
), LATERAL (SELECT unnest(checks, recursive := true))
