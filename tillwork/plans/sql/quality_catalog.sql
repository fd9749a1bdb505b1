-- The checks in the order in which they are logged, with the words that the log uses for them.
FROM (VALUES
    (1, 'Missing Customer Emails', 'Missing Data', 'Medium', 'customers have missing email addresses'),
    (2, 'Missing Customer Phones', 'Missing Data', 'Low', 'customers have missing phone numbers'),
    (3, 'Missing Product Categories', 'Missing Data', 'High', 'products have missing categories'),
    (4, 'Missing/Invalid Ship Dates', 'Missing Data', 'Critical', 'delivered orders have invalid ship dates'),
    (5, 'Negative Prices', 'Data Consistency', 'Critical', 'products have negative prices or costs'),
    (6, 'Unprofitable Products', 'Data Consistency', 'High', 'products have cost greater than selling price'),
    (7, 'Invalid Date Sequence', 'Data Consistency', 'Critical', 'orders have ship date before order date'),
    (8, 'Negative Stock', 'Data Consistency', 'High', 'products have negative stock quantities'),
    (9, 'Invalid Email Format', 'Data Consistency', 'Medium', 'customers have invalid email formats'),
    (10, 'Excessive Discounts', 'Business Rules', 'High', 'orders have discounts exceeding 30% threshold'),
    (11, 'Zero Value Orders', 'Business Rules', 'Critical', 'active orders have zero or negative amounts'),
    (12, 'Orders Missing Items', 'Business Rules', 'Critical', 'orders have no associated items'),
    (13, 'Unusually High Quantities', 'Business Rules', 'Medium', 'order items have quantities exceeding 100 units'),
    (14, 'Orphaned Order Items', 'Referential Integrity', 'Critical', 'order items reference non-existent orders'),
    (15, 'Invalid Product References', 'Referential Integrity', 'Critical',
     'order items reference non-existent products'),
    (16, 'Invalid Customer References', 'Referential Integrity', 'Critical', 'orders reference non-existent customers'),
    (17, 'Anomalous Order Values', 'Data Anomalies', 'Medium',
     'orders have values 10x above average (potential outliers)'),
    (18, 'Duplicate Customer Emails', 'Data Anomalies', 'High', 'email addresses are used by multiple customers'),
    (19, 'Zero Stock Active Products', 'Data Anomalies', 'Medium', 'products with zero stock have recent orders')
) AS checks(check_no, check_name, check_category, severity, phrase)
