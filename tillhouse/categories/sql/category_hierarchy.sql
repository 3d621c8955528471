-- Walking down from every top reaches all categories but those in or below a cycle.
WITH RECURSIVE reached AS (
    SELECT category_id, parent_category_id ISNULL AS is_rooted, [category_id] AS path
    FROM raw_categories
    WHERE parent_category_id ISNULL OR parent_category_id NOT IN (SELECT category_id FROM raw_categories)
    UNION ALL
    SELECT child.category_id, is_rooted, list_append(path, child.category_id)
    FROM raw_categories AS child JOIN reached ON reached.category_id = child.parent_category_id
)
SELECT
    category_id,
    CASE is_rooted WHEN true THEN 'rooted' WHEN false THEN 'orphaned' ELSE 'cyclic' END AS link_status,
    if(is_rooted, path[1], NULL) AS root_id,
    if(is_rooted, len(path) - 1, NULL)::INT AS depth,
    if(is_rooted, array_to_string(path, '/'), NULL) AS id_path
FROM raw_categories LEFT JOIN reached USING (category_id)
