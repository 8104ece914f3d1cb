WITH fact_sales AS (
    SELECT o.row_id, o.order_id, o.order_date, o.customer_name, o.category, o.sub_category,
           o.sales, o.quantity, o.discount, o.profit, o.state,
           o.tok AS first_name_token, n.gender_class,
           CASE WHEN n.gender_class IN ('female', 'mostly_female') THEN 'Female' WHEN n.gender_class IN ('male', 'mostly_male') THEN 'Male' ELSE 'Unknown' END AS gender_predicted,
           CASE WHEN regexp_full_match(o.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(o.order_date, '%m/%d/%Y') AS DATE) END AS parsed_date
    FROM (SELECT *, regexp_replace(split_part(customer_name, ' ', 1), '[^A-Za-z]', '', 'g') AS tok FROM order_rows) o
    LEFT JOIN first_names n ON n.first_name = o.tok AND o.tok <> ''
)
SELECT row_id, first_name_token, gender_class, gender_predicted FROM fact_sales
