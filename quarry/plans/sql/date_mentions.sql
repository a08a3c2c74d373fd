SELECT article_id, CAST(pos - 1 AS INTEGER) AS pos, mention
FROM (SELECT article_id, unnest(m) AS mention, unnest(range(1, len(m) + 1)) AS pos
      FROM (SELECT article_id, regexp_extract_all(raw, '(?:June|August|Dec|january) [0-9]+') AS m
            FROM articles))
