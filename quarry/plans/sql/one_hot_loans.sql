WITH vf AS (SELECT list(DISTINCT fico_range ORDER BY fico_range) AS v FROM loans WHERE split = 'train' AND fico_range IS NOT NULL),
vp AS (SELECT list(DISTINCT loan_purpose ORDER BY loan_purpose) AS v FROM loans WHERE split = 'train' AND loan_purpose IS NOT NULL)
SELECT loan_id, split, target,
       list_concat(list_transform(vf.v, lambda t: CASE WHEN t = fico_range THEN 1.0 ELSE 0.0 END),
                   list_transform(vp.v, lambda t: CASE WHEN t = loan_purpose THEN 1.0 ELSE 0.0 END)) AS features
FROM loans, vf, vp
