SELECT * EXCLUDE (price_cnt) FROM ({{watched_price_stats}})
