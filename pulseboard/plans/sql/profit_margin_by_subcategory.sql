SELECT category, sub_category, count(*) AS lines, sum(sales) AS revenue, sum(profit) AS profit,
       CASE WHEN sum(sales) <> 0 THEN sum(profit) / sum(sales) END AS margin, avg(discount) AS avg_discount
FROM order_rows
WHERE sales IS NOT NULL AND NOT isnan(sales) AND profit IS NOT NULL AND NOT isnan(profit)
GROUP BY category, sub_category
