SELECT p.node_id, p.handle, p.city, p.joined, p.status, p.interests, p.updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY node_id
        ORDER BY updated_at DESC, interests DESC NULLS LAST, handle DESC, city DESC NULLS LAST,
                 joined DESC, status DESC) AS rn
      FROM profiles) p
WHERE rn = 1
