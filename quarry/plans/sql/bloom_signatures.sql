WITH cur AS (
  SELECT node_id, interests
  FROM (SELECT node_id, interests, row_number() OVER (PARTITION BY node_id
          ORDER BY updated_at DESC, interests DESC NULLS LAST, handle DESC) AS rn FROM profiles)
  WHERE rn = 1),
bits AS (
  SELECT node_id,
         CAST(('0x' || substr(hex(encode(tag || '    ')), 1, 8)) AS BIGINT) << 5 AS b
  FROM (SELECT node_id, unnest(string_split(interests, '|')) AS tag FROM cur WHERE interests IS NOT NULL))
SELECT c.node_id, coalesce(bit_or(b), 0) AS signature
FROM cur c LEFT JOIN bits USING (node_id)
GROUP BY c.node_id
