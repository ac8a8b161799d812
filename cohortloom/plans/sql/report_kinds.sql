FROM (VALUES
    (1, 'LTV', 'Month'), (2, 'Revenue', 'Month'), (3, 'Repeat Purchase Rate', 'Month'),
    (4, 'LTV', 'First Product Purchased'), (5, 'Revenue', 'First Product Purchased'),
    (6, 'Repeat Purchase Rate', 'First Product Purchased')
) kinds(position, report_type, cohort_type)
