-- The ten agents with the largest total commission, ties by smaller id.
SELECT userid AS user_id, CAST(sum(coalesce(commissions, 0)) AS DOUBLE) AS commissions
FROM commissions WHERE userid IS NOT NULL GROUP BY 1 ORDER BY commissions DESC, user_id LIMIT 10
