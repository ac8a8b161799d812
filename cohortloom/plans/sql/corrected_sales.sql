-- uses: merge_reexported_orders
SELECT * REPLACE (
    nullif(translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
        AS customer_email
)
FROM merge_reexported_orders
