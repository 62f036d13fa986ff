-- Casino totals per provider name for March 2024.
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
SELECT providername AS provider_name, CAST(sum(coalesce(stake, 0)) AS DOUBLE) AS stake,
       CAST(sum(coalesce(winnings, 0)) AS DOUBLE) AS winnings,
       CAST(sum(coalesce(stake, 0)) - sum(coalesce(winnings, 0)) AS DOUBLE) AS ggr,
       CAST(sum(coalesce(betsnumber, 0)) AS BIGINT) AS bets
FROM cur WHERE CAST(placementdate AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND providername IS NOT NULL GROUP BY 1
