WITH q AS (SELECT query_id, doc_name, max(relevance) AS relevance FROM judgments GROUP BY query_id, doc_name),
st AS (SELECT query_id, count(*) FILTER (WHERE relevance >= 1) AS R,
              count(*) FILTER (WHERE relevance < 1) AS N
       FROM q GROUP BY query_id HAVING count(*) FILTER (WHERE relevance >= 1) > 0),
a AS (
  SELECT r.tag, r.query_id, r.doc_name, r."rank", st.R, st.N,
         coalesce(q.relevance, 0) AS g, q.relevance IS NOT NULL AS judged,
         coalesce(q.relevance, 0) >= 1 AS rel
  FROM runs r JOIN st USING (query_id) LEFT JOIN q USING (query_id, doc_name)),
b AS (
  SELECT *,
         sum(CAST(rel AS INTEGER)) OVER (PARTITION BY tag, query_id ORDER BY "rank", doc_name
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i,
         coalesce(sum(CAST(judged AND NOT rel AS INTEGER)) OVER (PARTITION BY tag, query_id ORDER BY "rank", doc_name
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nonrel_above,
         (pow(2, g) - 1) / 16.0 AS s
  FROM a),
c AS (
  SELECT *,
         coalesce(exp(sum(ln(1 - s)) OVER (PARTITION BY tag, query_id ORDER BY "rank", doc_name
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 1.0) AS keep
  FROM b)
SELECT tag, query_id, sum(CASE WHEN rel THEN i / "rank" ELSE 0 END) / any_value(R) AS ap,
       coalesce(max(CASE WHEN rel THEN 1.0 / "rank" END), 0.0) AS rr
FROM c GROUP BY tag, query_id
