SELECT *, replace(category_name, ' ', '_') AS category_slug FROM stg_categories
