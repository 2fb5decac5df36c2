SELECT * FROM ({{watched_price_stats}}) WHERE price_cnt > 0
