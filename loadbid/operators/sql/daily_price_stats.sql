WITH $valid_prices
SELECT zone, price_date, market, MIN(price) AS min_price, MAX(price) AS max_price, AVG(price) AS mean_price,
    COUNT(price) AS n_prices, COUNT(DISTINCT hour) AS n_hours
FROM valid_prices GROUP BY ALL
