, landed AS (
  SELECT 'laps' AS table_name, series, season, round, session,
    (series IS NOT NULL AND season IS NOT NULL AND round IS NOT NULL AND driver IS NOT NULL
     AND coalesce(session IN ('FP1','FP2','FP3','SQ','S','Q','R','T1','T2','T3','T4','T5','T6','T7','T8','T9','T10',
                              'T11','T12','T13','T14','T15','T16','T17','T18','T19','T20'), false)
     AND NOT coalesce(lap_number < 1, false) AND NOT coalesce(lap_ms <= 0, false)
     AND NOT coalesce(time_ms < 0, false)) AS ok
  FROM d_laps
  UNION ALL
  SELECT 'weather', series, season, round, session,
    (series IS NOT NULL AND season IS NOT NULL AND round IS NOT NULL
     AND coalesce(session IN ('FP1','FP2','FP3','SQ','S','Q','R','T1','T2','T3','T4','T5','T6','T7','T8','T9','T10',
                              'T11','T12','T13','T14','T15','T16','T17','T18','T19','T20'), false)
     AND NOT coalesce(time_ms < 0, false))
  FROM d_weather
  UNION ALL
  SELECT 'results', series, season, round, session,
    (series IS NOT NULL AND season IS NOT NULL AND round IS NOT NULL AND driver IS NOT NULL
     AND coalesce(session IN ('FP1','FP2','FP3','SQ','S','Q','R','T1','T2','T3','T4','T5','T6','T7','T8','T9','T10',
                              'T11','T12','T13','T14','T15','T16','T17','T18','T19','T20'), false))
  FROM d_results)
SELECT table_name, series, season, round, session,
  CAST(count(CASE WHEN ok THEN 1 END) AS BIGINT) AS stored_rows,
  CAST(count(CASE WHEN NOT ok THEN 1 END) AS BIGINT) AS quarantined_rows
FROM landed GROUP BY table_name, series, season, round, session
