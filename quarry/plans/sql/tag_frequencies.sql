SELECT tag, count(*) AS n
FROM (SELECT unnest(list_transform(string_split_regex(interests, '[|\-]'),
                                   lambda t: regexp_replace(lower(t), '%[0-9]{2}', '', 'g'))) AS tag
      FROM profiles WHERE interests IS NOT NULL)
GROUP BY tag
