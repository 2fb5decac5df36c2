-- Over a relation "profiles".
SELECT *, 'oldest' AS criterion, age_avg AS extreme_value FROM profiles QUALIFY age_avg = max(age_avg) OVER ()
UNION ALL
SELECT *, 'youngest', age_avg FROM profiles QUALIFY age_avg = min(age_avg) OVER ()
UNION ALL
SELECT *, 'most_men', men_share FROM profiles QUALIFY men_share = max(men_share) OVER ()
UNION ALL
SELECT *, 'most_women', women_share FROM profiles QUALIFY women_share = max(women_share) OVER ()
