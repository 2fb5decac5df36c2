SELECT DISTINCT *, date_trunc('week', make_timestamp(epoch_us(observed_at)))::DATE AS observed_week
FROM price_updates
