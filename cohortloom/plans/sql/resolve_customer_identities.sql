-- uses: first_purchase, customer_orders
WITH RECURSIVE marks AS (
    SELECT
        brand_id, customer_email,
        'spelling ' || translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS mark
    FROM first_purchase
    UNION ALL
    SELECT brand_id, customer_email, 'order ' || order_id FROM customer_orders
),
links AS (
    SELECT DISTINCT brand_id, a.customer_email, b.customer_email AS other
    FROM marks a JOIN marks b USING (brand_id, mark)
),
reached AS (
    FROM links
    UNION
    SELECT reached.brand_id, reached.customer_email, links.other
    FROM reached JOIN links ON links.brand_id = reached.brand_id AND links.customer_email = reached.other
)
SELECT
    reached.brand_id, reached.customer_email, min(other) AS person_email, count(*) AS n_addresses,
    strftime(min(first_purchase_day) FILTER (other = reached.customer_email), '%Y-%m') AS own_cohort,
    strftime(min(first_purchase_day), '%Y-%m') AS person_cohort
FROM reached JOIN first_purchase ON first_purchase.brand_id = reached.brand_id AND first_purchase.customer_email = other
GROUP BY reached.brand_id, reached.customer_email
