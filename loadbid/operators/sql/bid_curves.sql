WITH $bids
SELECT bid_date, zone, element,
    list(struct_pack(
        demandaFijaMw := bid_mwh, hora := CAST(hour + 1 AS INTEGER), idSubInt := 1,
        oiMw01 := 0, oiPrecio01 := 0, oiMw02 := 0, oiPrecio02 := 0, oiMw03 := 0, oiPrecio03 := 0
    ) ORDER BY hour) AS steps,
    COUNT(*) AS n_steps, bool_or(hour = 23) AS has_closing_hour
FROM bids GROUP BY bid_date, zone, element
