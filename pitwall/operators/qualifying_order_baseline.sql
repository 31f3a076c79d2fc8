, raced AS (SELECT DISTINCT series, season, round FROM cur WHERE session = 'R'),
cand AS (
  SELECT p.series, p.season, p.round, p.driver, p.qualifying_position FROM post_feats p
  WHERE EXISTS (SELECT 1 FROM raced r WHERE r.series = p.series AND r.season = p.season AND r.round = p.round)),
qob_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series, season, round ORDER BY qualifying_position, driver) AS INTEGER) AS predicted_position
  FROM cand),
joined AS (
  SELECT k.series, k.season, k.round, k.driver, k.predicted_position, CAST(r.position AS INTEGER) AS actual_position,
    CAST(k.predicted_position - r.position AS INTEGER) AS error
  FROM qob_ranked k JOIN rpos r USING (series, season, round, driver))
SELECT *, avg(CAST(abs(error) AS DOUBLE)) OVER (PARTITION BY series, season, round) AS event_mae FROM joined
