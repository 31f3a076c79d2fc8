, latest AS (
  SELECT e.* REPLACE (upper(trim(driver)) AS driver) FROM d_entries e
  WHERE published_at = (SELECT max(published_at) FROM d_entries x
                        WHERE x.series = e.series AND x.season = e.season AND x.round = e.round))
SELECT series, season, round, driver, driver_number, team, given_name, family_name, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series, season, round, driver
    ORDER BY driver_number NULLS LAST, team NULLS LAST, family_name NULLS LAST, given_name NULLS LAST) AS rn
  FROM latest) WHERE rn = 1
