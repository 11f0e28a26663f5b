SELECT category_id AS _id, category_id AS source_id, name, description, icon,
       TIMESTAMP '2025-01-01 00:00:00' AS migrated_at
FROM interest_categories
