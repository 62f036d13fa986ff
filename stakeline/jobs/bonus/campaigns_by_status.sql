-- Campaigns whose lower-cased status equals 'active' exactly.
SELECT * FROM campaigns WHERE lower(campaignstatus) = 'active'
