SELECT export_file, "check", severity, observed, passed FROM (
  SELECT export_file,
         [{'check': 'missing_columns', 'severity': 'error', 'observed': 0.0::DOUBLE, 'passed': true},
          {'check': 'min_rows', 'severity': 'error', 'observed': count(*)::DOUBLE, 'passed': count(*) >= 10},
          {'check': 'null_ticket_id', 'severity': 'error', 'observed': (count(*) FILTER (WHERE ticket_id IS NULL))::DOUBLE, 'passed': count(*) FILTER (WHERE ticket_id IS NULL) = 0},
          {'check': 'bad_date_created', 'severity': 'error', 'observed': (CASE WHEN coalesce(count(*), 0) = 0 THEN 0.0 ELSE round_even(10000.0 * CAST(count(*) FILTER (WHERE (try_strptime(date_created, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])) IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE), 0) / 100.0 END), 'passed': (CASE WHEN coalesce(count(*), 0) = 0 THEN 0.0 ELSE round_even(10000.0 * CAST(count(*) FILTER (WHERE (try_strptime(date_created, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])) IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE), 0) / 100.0 END) <= 5.0},
          {'check': 'null_date_resolved', 'severity': 'warning', 'observed': (count(*) FILTER (WHERE date_resolved IS NULL))::DOUBLE, 'passed': true}
         ] AS checks
  FROM tickets GROUP BY export_file
), LATERAL (SELECT unnest(checks, recursive := true))
