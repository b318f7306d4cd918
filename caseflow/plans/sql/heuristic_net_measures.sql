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
trip AS (
  SELECT activity AS a,
         lag(activity, 1) OVER (PARTITION BY source, case_id ORDER BY event_time, seq) AS b,
         lag(activity, 2) OVER (PARTITION BY source, case_id ORDER BY event_time, seq) AS a2
  FROM clean
),
loops AS (
  SELECT least(a, b) AS a, greatest(a, b) AS b, count(*) AS l FROM trip WHERE a2 = a AND b <> a GROUP BY ALL
),
succ AS (SELECT from_activity AS a, to_activity AS x, count AS n FROM dfg WHERE from_activity <> to_activity),
sym AS (
  SELECT least(from_activity, to_activity) AS b, greatest(from_activity, to_activity) AS c, sum(count) AS n
  FROM dfg WHERE from_activity <> to_activity GROUP BY ALL
)
SELECT 'loop2' AS kind, a, b, CAST(NULL AS VARCHAR) AS c, (round_even(CAST(CAST(l AS DOUBLE) / (l + 1.0) AS DOUBLE) * 10000.0, 0) / 10000.0) AS value FROM loops
UNION ALL
SELECT 'and_split', s1.a, s1.x, s2.x, (round_even(CAST(CAST(coalesce(sym.n, 0) AS DOUBLE) / (s1.n + s2.n + 1.0) AS DOUBLE) * 10000.0, 0) / 10000.0)
FROM succ s1 JOIN succ s2 ON s1.a = s2.a AND s1.x < s2.x
LEFT JOIN sym ON sym.b = s1.x AND sym.c = s2.x
