SELECT bid_date, CAST(bid_date - INTERVAL 3 DAY AS DATE) AS run_date, CAST(bid_date - INTERVAL 15 DAY AS DATE) AS lookback_start,
    CAST(bid_date - INTERVAL 1 DAY AS DATE) AS lookback_end, CAST(bid_date - INTERVAL 14 DAY AS DATE) AS price_day_1,
    CAST(bid_date - INTERVAL 7 DAY AS DATE) AS price_day_2, CAST(isodow(bid_date) - 1 AS INTEGER) AS weekday,
    strftime(bid_date, '%d/%m/%Y') AS date_text,
    CAST(day(bid_date) AS VARCHAR) || '-' ||
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
     'Noviembre', 'Diciembre'][month(bid_date)] || '-' || strftime(bid_date, '%Y') AS label
FROM (SELECT DISTINCT bid_date FROM bid_history)
