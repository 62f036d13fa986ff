-- Current accounts (test users kept) in total and by compliance-relevant status.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, creationdate DESC NULLS LAST,
               lastlogin DESC NULLS LAST, testuser DESC NULLS LAST, userprofileid DESC NULLS LAST,
               userprofile DESC NULLS LAST, userstatus DESC NULLS LAST, usertype DESC NULLS LAST,
               country DESC NULLS LAST, countryid DESC NULLS LAST, province DESC NULLS LAST, city DESC NULLS LAST,
               zipcode DESC NULLS LAST, lasttransactiondate DESC NULLS LAST, balance DESC NULLS LAST,
               credit DESC NULLS LAST, __cursor__ DESC NULLS LAST) AS rn
    FROM players) WHERE rn = 1)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE lower(trim(userstatus)) = 'enabled') AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE lower(trim(userstatus)) = 'frozen') AS BIGINT) AS frozen,
       CAST(count(*) FILTER (WHERE lower(trim(userstatus)) = 'disabled') AS BIGINT) AS disabled,
       CAST(count(*) FILTER (WHERE lower(trim(userstatus)) = 'be validated') AS BIGINT) AS pending_kyc
FROM p
