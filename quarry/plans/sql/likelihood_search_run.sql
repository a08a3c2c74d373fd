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
lens AS (SELECT article_id, sum(tf) AS doc_len FROM counts GROUP BY article_id),
cfs AS (SELECT term, sum(tf) AS cf FROM counts GROUP BY term),
total AS (SELECT sum(tf) AS c FROM counts),
qtoks AS (SELECT query_id, unnest(regexp_extract_all(lower(replace(replace(text, '#combine(', ''), ' )', '')), '[\p{L}\p{N}_]{2,}')) AS term FROM topics),
qlen AS (SELECT query_id, count(*) AS n FROM qtoks GROUP BY query_id),
cand AS (SELECT DISTINCT q.query_id, c.article_id FROM qtoks q JOIN counts c USING (term)),
scored AS (
  SELECT cand.query_id, cand.article_id,
         sum(ln((coalesce(c.tf, 0) + 1500.0 * coalesce(cfs.cf, 0.5) / (SELECT c FROM total))
                / (l.doc_len + 1500.0))) / any_value(ql.n) AS raw_score
  FROM cand
  JOIN qtoks q ON q.query_id = cand.query_id
  JOIN lens l ON l.article_id = cand.article_id
  JOIN qlen ql ON ql.query_id = cand.query_id
  LEFT JOIN counts c ON c.article_id = cand.article_id AND c.term = q.term
  LEFT JOIN cfs ON cfs.term = q.term
  GROUP BY cand.query_id, cand.article_id),
ranked AS (
  SELECT query_id, article_id, round(raw_score, 10) AS score,
         CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(raw_score, 10) DESC, article_id)
              AS INTEGER) AS rank
  FROM scored)
SELECT r.query_id, a.name AS doc_name, r.rank, r.score
FROM ranked r JOIN articles a USING (article_id)
WHERE r.rank <= 1000
