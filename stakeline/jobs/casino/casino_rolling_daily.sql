-- Dense daily casino calendar from the first to the last placement day of the current provider-player-day
-- totals: players and rounds of the day, distinct players over the trailing 30 days (counted directly over
-- the 30-day span), trailing stake and GGR, and trailing GGR per active player (0 without players).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY casinoid
      ORDER BY __cursor__ DESC NULLS LAST, insertdate DESC NULLS LAST, placementdate DESC NULLS LAST,
               stake DESC NULLS LAST, winnings DESC NULLS LAST, betsnumber DESC NULLS LAST, userid DESC NULLS LAST,
               providername DESC NULLS LAST, bookmakerprovidername DESC NULLS LAST, providerid DESC NULLS LAST,
               casinotype DESC NULLS LAST, casinotypeid DESC NULLS LAST, currencyid DESC NULLS LAST,
               bonus DESC NULLS LAST, jackpot DESC NULLS LAST, jackpotcontribution DESC NULLS LAST) AS rn
    FROM casino_play) WHERE rn = 1),
rows_ AS (SELECT CAST(placementdate AS DATE) AS d, * FROM cur WHERE placementdate IS NOT NULL),
cal AS (
  SELECT CAST(g AS DATE) AS date
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM rows_), generate_series(lo, hi, INTERVAL 1 DAY) AS t(g)),
daily AS (
  SELECT d AS date, count(DISTINCT userid) AS players, sum(coalesce(betsnumber, 0)) AS rounds,
         sum(coalesce(stake, 0)) AS stake, sum(coalesce(stake, 0) - coalesce(winnings, 0)) AS ggr
  FROM rows_ GROUP BY d),
trail AS (
  SELECT c.date,
         (SELECT count(DISTINCT userid) FROM rows_ r WHERE r.d BETWEEN c.date - 29 AND c.date) AS active,
         (SELECT sum(stake) FROM daily x WHERE x.date BETWEEN c.date - 29 AND c.date) AS stake30,
         (SELECT sum(ggr) FROM daily x WHERE x.date BETWEEN c.date - 29 AND c.date) AS ggr30
  FROM cal c)
SELECT c.date, CAST(coalesce(dl.players, 0) AS BIGINT) AS players_daily,
       CAST(coalesce(dl.rounds, 0) AS BIGINT) AS rounds_daily, CAST(t.active AS BIGINT) AS active_players_30d,
       CAST(coalesce(t.stake30, 0) AS DOUBLE) AS casino_stake_30d, CAST(coalesce(t.ggr30, 0) AS DOUBLE) AS casino_ggr_30d,
       CASE WHEN t.active > 0 THEN CAST(coalesce(t.ggr30, 0) AS DOUBLE) / t.active ELSE 0.0 END AS ggr_per_active_30d
FROM cal c LEFT JOIN daily dl ON dl.date = c.date JOIN trail t ON t.date = c.date
