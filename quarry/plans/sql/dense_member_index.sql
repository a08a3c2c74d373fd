SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM members
