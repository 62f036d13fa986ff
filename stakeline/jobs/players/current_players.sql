-- Current version of every player after dropping rows flagged as test users.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, creationdate DESC NULLS LAST,
               lastlogin DESC NULLS LAST, testuser DESC NULLS LAST, userprofileid DESC NULLS LAST,
               userprofile DESC NULLS LAST, userstatus DESC NULLS LAST, usertype DESC NULLS LAST,
               country DESC NULLS LAST, countryid DESC NULLS LAST, province DESC NULLS LAST, city DESC NULLS LAST,
               zipcode DESC NULLS LAST, lasttransactiondate DESC NULLS LAST, balance DESC NULLS LAST,
               credit DESC NULLS LAST, __cursor__ DESC NULLS LAST) AS rn
    FROM players WHERE coalesce(testuser, 0) <> 1) WHERE rn = 1)
SELECT userid, testuser, userprofileid, userprofile, userstatus, usertype, country, countryid, province, city,
       zipcode, creationdate, lastlogin, dateversion, detaildateversion, lasttransactiondate, balance, credit,
       __cursor__
FROM p
