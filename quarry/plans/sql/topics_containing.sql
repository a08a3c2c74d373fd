SELECT count(*) AS n_topics, coalesce(list_sort(list(query_id)), []::VARCHAR[]) AS query_ids
FROM topics WHERE contains(text, 'the')
