WITH t AS (
  SELECT node_id, unnest(list_transform(string_split_regex(interests, '[|\-]'),
                                        lambda x: regexp_replace(lower(x), '%[0-9]{2}', '', 'g'))) AS tag
  FROM profiles WHERE interests IS NOT NULL),
f AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
top AS (SELECT tag, row_number() OVER (ORDER BY n DESC, tag) AS rnk FROM f ORDER BY n DESC, tag LIMIT 10),
hits AS (SELECT DISTINCT t.node_id, t.tag, top.rnk FROM t JOIN top ON t.tag = top.tag)
SELECT n.node_id, coalesce(h.top, []::VARCHAR[]) AS top
FROM (SELECT DISTINCT node_id FROM profiles) n
LEFT JOIN (SELECT node_id, list(tag ORDER BY rnk) AS top FROM hits GROUP BY node_id) h
  ON n.node_id = h.node_id
