SELECT min(row_id) AS first_row_id, count(*) AS copies, order_id, customer_name, sales
FROM order_rows
GROUP BY order_id, order_date, customer_name, category, sub_category, sales, quantity, discount, profit, state
HAVING count(*) >= 2
