WITH merged AS ({{demography_upsert}})
SELECT * FROM (WITH demography AS (FROM merged) {{inhabited_city_profiles}})
