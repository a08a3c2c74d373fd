WITH cur AS (
  SELECT node_id, interests
  FROM (SELECT node_id, interests, row_number() OVER (PARTITION BY node_id
          ORDER BY updated_at DESC, interests DESC NULLS LAST, handle DESC) AS rn FROM profiles)
  WHERE rn = 1),
tagged AS (
  SELECT node_id, coalesce(string_split(interests, '|'), []::VARCHAR[]) AS tags FROM cur),
sig AS (
  SELECT node_id, tags,
         coalesce((SELECT bit_or(CAST(('0x' || substr(hex(encode(t || '    ')), 1, 8)) AS BIGINT) << 5)
                   FROM unnest(tags) AS u(t)), 0) AS sig
  FROM tagged),
keys AS (
  SELECT k AS key, CAST(('0x' || substr(hex(encode(k || '    ')), 1, 8)) AS BIGINT) << 5 AS kb
  FROM (VALUES ('AI'), ('computers'), ('travel')) v(k))
SELECT key,
       count(*) FILTER (WHERE (sig & kb) = kb) AS candidates,
       count(*) FILTER (WHERE (sig & kb) = kb AND list_contains(tags, key)) AS true_pos,
       count(*) FILTER (WHERE (sig & kb) = kb AND NOT list_contains(tags, key)) AS false_pos,
       count(*) FILTER (WHERE (sig & kb) <> kb AND list_contains(tags, key)) AS false_neg
FROM sig, keys
GROUP BY key
