-- Shared definitions: distinct tables, current calendar, current results,
-- qualifying features and point-in-time history for every driver-event key.
WITH
d_schedule AS (SELECT DISTINCT * FROM schedule),
d_laps AS (SELECT DISTINCT * FROM laps),
d_weather AS (SELECT DISTINCT * FROM weather),
d_results AS (SELECT DISTINCT * FROM results),
d_entries AS (SELECT DISTINCT * FROM entries),
cal AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      count(*) OVER (PARTITION BY series, season, round) AS revisions,
      row_number() OVER (PARTITION BY series, season, round
        ORDER BY published_at DESC NULLS LAST, event_date ASC NULLS LAST, event_name ASC NULLS LAST,
                 official_name ASC NULLS LAST, location ASC NULLS LAST, country ASC NULLS LAST,
                 event_format ASC NULLS LAST) AS rn
    FROM d_schedule) WHERE rn = 1),
res_num AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(position_raw), '[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(trim(position_raw), '^([0-9]+)', 1) AS INTEGER) END AS position
  FROM d_results),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      count(*) OVER (PARTITION BY series, season, round, session, driver) AS versions,
      row_number() OVER (PARTITION BY series, season, round, session, driver
        ORDER BY received_at DESC NULLS LAST, position ASC NULLS LAST, position_raw ASC NULLS LAST,
                 team ASC NULLS LAST, points ASC NULLS LAST, grid_position ASC NULLS LAST,
                 status ASC NULLS LAST) AS rn
    FROM res_num) WHERE rn = 1),
qf_d AS (
  SELECT series, season, round, driver,
    CAST(sum(lap_ms) AS DOUBLE) / count(lap_ms) / 1000 AS a,
    CASE WHEN count(lap_ms) = 1 THEN CAST(0 AS DOUBLE) ELSE stddev_samp(CAST(lap_ms AS DOUBLE) / 1000) END AS s,
    min(CAST(lap_ms AS DOUBLE) / 1000) AS b,
    count(lap_ms) AS n,
    count(CASE WHEN lap_ms IS NOT NULL THEN pit_out_ms END) AS p
  FROM d_laps WHERE session = 'Q' GROUP BY series, season, round, driver),
qf_s AS (SELECT series, season, round, max(n) AS sn FROM qf_d GROUP BY series, season, round),
qf AS (
  SELECT d.series, d.season, d.round, d.driver,
    a AS q_avg_lap_time, s AS q_std_lap_time, b AS q_best_lap_time,
    CASE WHEN sn > 0 THEN n END AS q_lap_count,
    CASE WHEN sn > 0 THEN p END AS q_pit_stop_count
  FROM qf_d d JOIN qf_s x ON d.series = x.series AND d.season = x.season AND d.round = x.round
  WHERE d.n > 0 OR x.sn = 0),
qpos AS (
  SELECT series, season, round, driver, CAST(position AS DOUBLE) AS qp FROM cur WHERE session = 'Q'),
post_feats AS (
  SELECT qf.*, coalesce(qpos.qp, 25.0) AS qualifying_position
  FROM qf LEFT JOIN qpos USING (series, season, round, driver)),
rpos AS (
  SELECT series, season, round, driver, position FROM cur WHERE session = 'R' AND position IS NOT NULL),
post_ds AS (
  SELECT p.series, p.season, p.round, p.driver, q_avg_lap_time, q_std_lap_time, q_best_lap_time,
    q_lap_count, q_pit_stop_count, qualifying_position, CAST(r.position AS INTEGER) AS position
  FROM post_feats p JOIN rpos r USING (series, season, round, driver)),
roster_entries AS (
  SELECT DISTINCT series, season, round, upper(trim(driver)) AS driver FROM d_entries),
roster_race AS (
  SELECT DISTINCT series, season, round, driver FROM cur WHERE session = 'R'),
roster_all AS (
  SELECT * FROM roster_entries UNION SELECT * FROM roster_race
  UNION SELECT series, season, round, driver FROM qf),
rd AS (
  SELECT r.*, c.event_date AS target_date
  FROM roster_all r LEFT JOIN cal c USING (series, season, round)),
races AS (
  SELECT cu.series, cu.season, cu.round, cu.driver, cu.position,
    coalesce(cu.points, 0.0) AS points, cu.grid_position, c.event_date
  FROM cur cu JOIN cal c USING (series, season, round)
  WHERE cu.session = 'R' AND cu.position IS NOT NULL AND NOT coalesce(c.event_format = 'testing', false)),
prior AS (
  SELECT rd.series, rd.season, rd.round, rd.driver, rc.season AS prior_season, rc.round AS prior_round,
    rc.event_date AS prior_event_date, rc.position, rc.points, rc.grid_position
  FROM rd JOIN races rc
    ON rc.series = rd.series AND rc.driver = rd.driver AND rc.season IN (rd.season, rd.season - 1)
  WHERE rd.target_date IS NOT NULL AND rc.season >= 2000 AND rc.event_date < rd.target_date),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY series, season, round, driver
      ORDER BY prior_event_date DESC, prior_season DESC, prior_round DESC) AS rn,
    row_number() OVER (PARTITION BY series, season, round, driver
      ORDER BY prior_season DESC, prior_event_date ASC, prior_round ASC) AS rn_coded
  FROM prior),
hist_agg AS (
  SELECT series, season, round, driver,
    avg(CASE WHEN rn <= 5 THEN position END) AS form,
    avg(CASE WHEN rn_coded <= 5 THEN position END) AS form_coded,
    sum(CASE WHEN prior_season = season THEN points END) AS pts,
    count(CASE WHEN prior_season = season AND position = 1 AND grid_position = 1 THEN 1 END) AS poles,
    count(CASE WHEN prior_season = season AND position = 1 THEN 1 END) AS wins
  FROM ranked GROUP BY series, season, round, driver),
hist AS (
  SELECT rd.series, rd.season, rd.round, rd.driver,
    CASE WHEN target_date IS NOT NULL THEN CAST(coalesce(form, 20.0) AS DOUBLE) END AS hist_avg_finish_last_5,
    CASE WHEN target_date IS NOT NULL THEN CAST(coalesce(pts, 0.0) AS DOUBLE) END AS hist_points_total_season,
    CASE WHEN target_date IS NOT NULL THEN CAST(coalesce(poles, 0) AS BIGINT) END AS hist_poles_season,
    CASE WHEN target_date IS NOT NULL THEN CAST(coalesce(wins, 0) AS BIGINT) END AS hist_wins_season,
    CAST(NULL AS DOUBLE) AS driver_age,
    CASE WHEN target_date IS NOT NULL THEN CAST(0 AS INTEGER) END AS driver_experience_years,
    CASE WHEN target_date IS NOT NULL THEN CAST(coalesce(form_coded, 20.0) AS DOUBLE) END AS coded_form,
    CASE WHEN target_date IS NOT NULL THEN CAST(0 AS BIGINT) END AS coded_poles
  FROM rd LEFT JOIN hist_agg USING (series, season, round, driver)),
pre_ds AS (
  SELECT h.series, h.season, h.round, h.driver, hist_avg_finish_last_5, hist_points_total_season,
    hist_poles_season, hist_wins_season, driver_age, driver_experience_years,
    CAST(r.position AS INTEGER) AS position
  FROM roster_race x JOIN hist h USING (series, season, round, driver)
  JOIN rpos r USING (series, season, round, driver)),
train_ev AS (
  SELECT series, season, round, event_name, event_date FROM cal
  WHERE season BETWEEN 2024 AND 2025
    AND NOT coalesce(event_format = 'testing', false)
    AND coalesce(contains(lower(event_name), 'grand prix'), false)
    AND NOT coalesce(season = 2025 AND event_date >= DATE '2025-06-01', false)),
train_rows AS (
  SELECT p.* FROM post_ds p
  WHERE EXISTS (SELECT 1 FROM train_ev t WHERE t.series = p.series AND t.season = p.season AND t.round = p.round))
