SELECT age, {{head_counts}}
FROM ({{aged_users}})
GROUP BY age
