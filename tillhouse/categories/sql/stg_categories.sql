SELECT * REPLACE (lower(trim(category_name, ' ')) AS category_name, lower(trim(department, ' ')) AS department)
FROM raw_categories
