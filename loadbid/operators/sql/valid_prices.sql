valid_prices AS (
    SELECT zone, price_date, hour_ending, hour_ending - 1 AS hour, market,
        CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM zonal_prices
    WHERE market IN ('mda', 'mtr') AND hour_ending BETWEEN 1 AND 24
)
