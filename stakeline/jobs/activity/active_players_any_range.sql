-- Different active players of every date range, counted range by range from the logs.
WITH slips AS (
  SELECT * FROM betslips QUALIFY row_number() OVER (
    PARTITION BY betslipid
    ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, paymentdate DESC NULLS LAST,
             placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST, outcometype DESC NULLS LAST, stake DESC NULLS LAST,
             winnings DESC NULLS LAST, userid DESC NULLS LAST, betsliptype DESC NULLS LAST) = 1),
rounds AS (
  SELECT * FROM casino_play QUALIFY row_number() OVER (
    PARTITION BY casinoid
    ORDER BY __cursor__ DESC NULLS LAST, insertdate DESC NULLS LAST, placementdate DESC NULLS LAST, stake DESC NULLS LAST,
             winnings DESC NULLS LAST, betsnumber DESC NULLS LAST, userid DESC NULLS LAST) = 1),
days AS (
  SELECT DISTINCT userid, CAST(placementdate AS DATE) AS date, true AS sports FROM slips WHERE userid IS NOT NULL AND placementdate IS NOT NULL
  UNION SELECT DISTINCT userid, CAST(placementdate AS DATE), false FROM rounds WHERE userid IS NOT NULL AND placementdate IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
-- A player's first active day inside a range decides whether the range holds the player.
firsts AS (
  SELECT s.d AS start_date, userid, min(date) FILTER (WHERE sports) AS bet, min(date) FILTER (WHERE NOT sports) AS played, min(date) AS either_one
  FROM calendar s JOIN days ON date >= s.d GROUP BY 1, 2)
SELECT s.d AS start_date, e.d AS end_date, CAST(count(*) FILTER (WHERE bet <= e.d) AS BIGINT) AS sports_actives,
       CAST(count(*) FILTER (WHERE played <= e.d) AS BIGINT) AS casino_actives, CAST(count(*) FILTER (WHERE either_one <= e.d) AS BIGINT) AS actives
FROM calendar s JOIN calendar e ON s.d <= e.d LEFT JOIN firsts f ON f.start_date = s.d GROUP BY 1, 2
