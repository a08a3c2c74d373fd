SELECT query_id, replace(replace(text, '#combine(', ''), ' )', '') AS text FROM topics
