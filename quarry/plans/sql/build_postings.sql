WITH corpus AS (
  SELECT article_id, name,
         CASE WHEN instr(raw, '<pre>') > 0 AND strpos(substr(raw, instr(raw, '<pre>') + 5), '</pre>') > 0
              THEN trim(substr(raw, instr(raw, '<pre>') + 5,
                               strpos(substr(raw, instr(raw, '<pre>') + 5), '</pre>') - 1),
                        chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))
              ELSE '' END AS text
  FROM articles),
occ AS (
  SELECT article_id, len(toks) AS doc_len, unnest(toks) AS term,
         unnest(range(0, len(toks))) AS pos
  FROM (SELECT article_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS toks FROM corpus)),
post AS (
  SELECT term, article_id, count(*) AS tf, list_sort(list(CAST(pos AS INTEGER))) AS positions,
         CAST(any_value(doc_len) AS BIGINT) AS doc_len
  FROM occ GROUP BY term, article_id)
SELECT term, article_id, tf, positions, doc_len,
       count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY term) AS cf
FROM post
