, req AS (
  SELECT DISTINCT series, season, identifier FROM (
    SELECT series, season, CAST(round AS VARCHAR) AS identifier FROM cal
    UNION ALL SELECT series, season, event_name FROM cal
    UNION ALL SELECT series, season, lower(location) FROM cal
    UNION ALL SELECT series, season, 'Atlantis Ring' FROM cal)
  WHERE identifier IS NOT NULL),
cand AS (
  SELECT q.series, q.season, q.identifier, c.round, c.event_date,
    CASE WHEN regexp_full_match(q.identifier, '[0-9]+')
         THEN (CASE WHEN c.round = TRY_CAST(q.identifier AS INTEGER) THEN 0 END)
         WHEN c.event_name = q.identifier THEN 1
         WHEN regexp_matches(c.event_name, '(?i)' || q.identifier) THEN 2 END AS tier
  FROM req q JOIN cal c ON c.series = q.series AND c.season = q.season),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, identifier
      ORDER BY tier, round, event_date) AS rn
    FROM cand WHERE tier IS NOT NULL) WHERE rn = 1)
SELECT q.series, q.season, q.identifier, b.round AS resolved_round, b.event_date
FROM req q LEFT JOIN best b USING (series, season, identifier)
