WITH $valid_prices
SELECT zone, hour,
    AVG(CASE WHEN market = 'mda' THEN price END) AS da_price,
    AVG(CASE WHEN market = 'mtr' THEN price END) AS rt_price,
    COUNT(CASE WHEN market = 'mda' THEN price END) AS n_da,
    COUNT(CASE WHEN market = 'mtr' THEN price END) AS n_rt
FROM valid_prices
WHERE price_date IN (DATE '$bid_date' - INTERVAL 7 DAY, DATE '$bid_date' - INTERVAL 14 DAY)
  AND zone IN (SELECT zone FROM meter_registry WHERE zone IS NOT NULL)
GROUP BY zone, hour
