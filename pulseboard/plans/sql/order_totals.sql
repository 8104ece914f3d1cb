SELECT order_id,
       CASE WHEN min(order_date) = max(order_date) THEN min(order_date) END AS order_date,
       CASE WHEN min(customer_name) = max(customer_name) THEN min(customer_name) END AS customer_name,
       CASE WHEN min(state) = max(state) THEN min(state) END AS state,
       count(*) AS lines, sum(sales) AS revenue, sum(profit) AS profit, CAST(sum(quantity) AS BIGINT) AS units
FROM order_rows GROUP BY order_id
