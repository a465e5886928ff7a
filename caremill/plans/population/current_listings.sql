-- The last loaded row of each member in each period.
SELECT * FROM members
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY period, member_id ORDER BY row_id DESC) = 1
