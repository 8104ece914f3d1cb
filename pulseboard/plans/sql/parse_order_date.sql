SELECT order_date, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS parsed_date
FROM (SELECT DISTINCT order_date FROM order_rows WHERE order_date IS NOT NULL)
