-- Daily casino stake, winnings, GGR, rounds and players over current provider-player-day totals.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY casinoid
      ORDER BY __cursor__ DESC NULLS LAST, insertdate DESC NULLS LAST, placementdate DESC NULLS LAST,
               stake DESC NULLS LAST, winnings DESC NULLS LAST, betsnumber DESC NULLS LAST, userid DESC NULLS LAST,
               providername DESC NULLS LAST, bookmakerprovidername DESC NULLS LAST, providerid DESC NULLS LAST,
               casinotype DESC NULLS LAST, casinotypeid DESC NULLS LAST, currencyid DESC NULLS LAST,
               bonus DESC NULLS LAST, jackpot DESC NULLS LAST, jackpotcontribution DESC NULLS LAST) AS rn
    FROM casino_play) WHERE rn = 1)
SELECT CAST(placementdate AS DATE) AS date, CAST(sum(coalesce(stake, 0)) AS DOUBLE) AS casino_stake,
       CAST(sum(coalesce(winnings, 0)) AS DOUBLE) AS casino_winnings,
       CAST(sum(coalesce(stake, 0)) - sum(coalesce(winnings, 0)) AS DOUBLE) AS casino_ggr,
       CAST(sum(coalesce(betsnumber, 0)) AS BIGINT) AS casino_bets,
       CAST(count(DISTINCT userid) AS BIGINT) AS casino_actives
FROM cur WHERE placementdate IS NOT NULL GROUP BY 1
