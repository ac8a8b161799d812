-- uses: load_brand_sales
SELECT *, NULL::TIMESTAMP AS landed_at, NULL::VARCHAR AS channel FROM load_brand_sales
