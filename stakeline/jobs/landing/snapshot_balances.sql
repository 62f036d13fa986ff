-- Every balances row unchanged, tagged with today's snapshot id.
SELECT *, CAST(current_date AS VARCHAR) AS snapshot_id FROM balances
