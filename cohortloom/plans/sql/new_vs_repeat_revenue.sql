-- uses: prepare_sales
WITH months AS (
    SELECT
        brand_id, purchase_month,
        coalesce(sum(total_sales) FILTER (is_first_purchase), 0) AS firsts,
        coalesce(sum(total_sales) FILTER (is_repeat_purchase AND customer_email IS NOT NULL), 0) AS repeats,
        coalesce(sum(total_sales) FILTER (customer_email IS NULL), 0) AS anonymous,
        firsts + repeats + anonymous AS total
    FROM prepare_sales
    GROUP BY brand_id, purchase_month
)
SELECT
    this.brand_id, this.purchase_month,
    this.firsts::DOUBLE AS first_sales, this.repeats::DOUBLE AS repeat_sales,
    this.anonymous::DOUBLE AS anonymous_sales, this.total::DOUBLE AS total_sales,
    this.repeats / nullif(this.firsts + this.repeats, 0) AS repeat_share,
    past.total::DOUBLE AS total_sales_year_ago
FROM months this
LEFT JOIN months past ON past.brand_id = this.brand_id AND past.purchase_month + INTERVAL 1 YEAR = this.purchase_month
