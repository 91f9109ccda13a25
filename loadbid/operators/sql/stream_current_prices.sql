SELECT zone, price_date, hour_ending, market, arg_max(price, (published_at, price)) AS price, MAX(published_at) AS published_at,
    arg_min(price, (published_at, price)) AS first_price, COUNT(DISTINCT price) AS n_prices
FROM price_feed
WHERE market IN ('mda', 'mtr') AND hour_ending BETWEEN 1 AND 24 AND price IS NOT NULL AND NOT isnan(price)
GROUP BY ALL
