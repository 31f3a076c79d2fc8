, modes AS (
  SELECT series, season, round, m.mode FROM cal,
    (SELECT 'post_qualifying' AS mode UNION ALL SELECT 'pre_qualifying') m),
hasq AS (SELECT DISTINCT series, season, round FROM d_laps WHERE session = 'Q'),
hasr AS (SELECT DISTINCT series, season, round FROM d_results WHERE session = 'R'),
n AS (
  SELECT series, season, round, 'post_qualifying' AS mode, count(*) AS n FROM post_ds GROUP BY ALL
  UNION ALL SELECT series, season, round, 'pre_qualifying', count(*) FROM pre_ds GROUP BY ALL)
SELECT m.series, m.season, m.round, m.mode,
  CASE WHEN m.mode = 'post_qualifying' AND q.series IS NULL THEN 'no_qualifying_laps'
       WHEN r.series IS NULL THEN 'no_race_results'
       WHEN coalesce(n.n, 0) = 0 THEN 'no_labelled_rows'
       ELSE 'ready' END AS status,
  CAST(coalesce(n.n, 0) AS BIGINT) AS labelled_rows
FROM modes m
LEFT JOIN hasq q USING (series, season, round)
LEFT JOIN hasr r USING (series, season, round)
LEFT JOIN n USING (series, season, round, mode)
