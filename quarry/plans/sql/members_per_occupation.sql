SELECT occupation, count(*) AS n_members
FROM members
WHERE occupation IS NOT NULL
GROUP BY occupation
ORDER BY occupation
