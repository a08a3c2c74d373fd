SELECT node_id, updated_at,
       CASE WHEN interests IS NULL THEN []::VARCHAR[]
            ELSE list_transform(string_split_regex(interests, '[|\-]'),
                                lambda t: regexp_replace(lower(t), '%[0-9]{2}', '', 'g')) END AS tags
FROM profiles
