WITH clean AS (
  SELECT source, case_id, activity, event_time, seq, resource, priority, category
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, case_id, activity, event_time
      ORDER BY seq, resource NULLS FIRST, priority NULLS FIRST, category NULLS FIRST) AS dup
    FROM (
      SELECT source, case_id, lower(regexp_replace(activity, '^[ \t]+|[ \t]+$', '', 'g')) AS activity, event_time AT TIME ZONE 'UTC' AS event_time,
             event_id AS seq, resource,
             regexp_replace(priority, '^[ \t]+|[ \t]+$', '', 'g') AS priority, regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g') AS category
      FROM log_events
      WHERE case_id IS NOT NULL AND activity IS NOT NULL AND event_time IS NOT NULL
    )
  )
  WHERE dup = 1
),
pairs AS (
  SELECT source, case_id,
         lag(activity) OVER (PARTITION BY source, case_id ORDER BY event_time, seq) AS from_activity,
         activity AS to_activity,
         (round_even(CAST((CAST(epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY source, case_id ORDER BY event_time, seq)) AS DOUBLE) / 60000000.0) AS DOUBLE) * 100.0, 0) / 100.0) AS gap_mins
  FROM clean
),
dfg AS (
  SELECT from_activity, to_activity, count(*) AS count FROM pairs WHERE from_activity IS NOT NULL
  GROUP BY from_activity, to_activity
),
seqs AS (SELECT source, case_id, list(activity ORDER BY event_time, seq) AS variant FROM clean GROUP BY ALL),
vc AS (SELECT variant, count(*) AS n FROM seqs GROUP BY variant),
ac AS (SELECT activity, count(*) AS n FROM clean GROUP BY activity),
bnd AS (
  SELECT 'start' AS kind, arg_min(activity, (event_time, seq)) AS activity FROM clean GROUP BY source, case_id
  UNION ALL
  SELECT 'end' AS kind, arg_max(activity, (event_time, seq)) AS activity FROM clean GROUP BY source, case_id
)
SELECT (SELECT count(*) FROM clean) AS total_events,
       (SELECT count(*) FROM seqs) AS total_cases,
       (SELECT count(DISTINCT activity) FROM clean) AS total_activities,
       (SELECT count(*) FROM vc) AS total_variants,
       (SELECT array_to_string(variant, ' → ') FROM vc ORDER BY n DESC, variant LIMIT 1) AS top_variant,
       (SELECT n FROM vc ORDER BY n DESC, variant LIMIT 1) AS top_variant_cases,
       (CASE WHEN coalesce((SELECT count(*) FROM seqs), 0) = 0 THEN 0.0 ELSE round_even(1000.0 * CAST((SELECT n FROM vc ORDER BY n DESC, variant LIMIT 1) AS DOUBLE) / CAST((SELECT count(*) FROM seqs) AS DOUBLE), 0) / 10.0 END) AS top_variant_pct,
       (SELECT activity FROM ac ORDER BY n DESC, activity LIMIT 1) AS top_activity,
       (SELECT from_activity || ' → ' || to_activity FROM dfg ORDER BY count DESC, from_activity, to_activity LIMIT 1) AS strongest_edge,
       (SELECT count FROM dfg ORDER BY count DESC, from_activity, to_activity LIMIT 1) AS strongest_edge_count,
       (SELECT list_sort(list(DISTINCT activity)) FROM bnd WHERE kind = 'start') AS start_activities,
       (SELECT list_sort(list(DISTINCT activity)) FROM bnd WHERE kind = 'end') AS end_activities
