WITH $valid_prices
SELECT zone, price_date, hour_ending, CAST(hour AS INTEGER) AS hour, market, price FROM valid_prices
