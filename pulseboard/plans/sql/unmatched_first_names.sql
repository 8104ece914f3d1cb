WITH t AS (SELECT regexp_replace(split_part(customer_name, ' ', 1), '[^A-Za-z]', '', 'g') AS first_name_token, customer_name FROM order_rows)
SELECT first_name_token, count(*) AS lines, count(DISTINCT customer_name) AS customers
FROM t WHERE first_name_token <> '' AND first_name_token NOT IN (SELECT first_name FROM first_names)
GROUP BY first_name_token
