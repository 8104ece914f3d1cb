WITH c AS (
    SELECT customer_name, sum(sales) AS revenue, count(*) AS lines, count(DISTINCT order_id) AS orders
    FROM order_rows WHERE customer_name IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales)
    GROUP BY customer_name
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_name COLLATE "binary" ASC) AS INTEGER) AS rank, customer_name, revenue, lines, orders
FROM c QUALIFY rank <= 20
