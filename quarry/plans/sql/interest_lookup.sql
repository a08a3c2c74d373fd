WITH corpus AS (
  SELECT article_id, name,
         CASE WHEN instr(raw, '<pre>') > 0 AND strpos(substr(raw, instr(raw, '<pre>') + 5), '</pre>') > 0
              THEN trim(substr(raw, instr(raw, '<pre>') + 5,
                               strpos(substr(raw, instr(raw, '<pre>') + 5), '</pre>') - 1),
                        chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))
              ELSE '' END AS text
  FROM articles),
counts AS (
  SELECT article_id, term, count(*) AS tf
  FROM (SELECT article_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM corpus)
  GROUP BY article_id, term),
cur AS (
  SELECT node_id, interests
  FROM (SELECT node_id, interests, row_number() OVER (PARTITION BY node_id
          ORDER BY updated_at DESC, interests DESC NULLS LAST, handle DESC) AS rn FROM profiles)
  WHERE rn = 1),
tags AS (SELECT DISTINCT node_id, interests, unnest(string_split(interests, '|')) AS tag FROM cur)
SELECT tag AS key, node_id, interests FROM tags WHERE tag IN (SELECT term FROM counts)
