SELECT series, season, round, event_date, event_format FROM cal
WHERE NOT coalesce(season = 2025 AND event_date >= DATE '2025-06-01', false)
