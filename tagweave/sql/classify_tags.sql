SELECT category_id, name, CASE
    WHEN lower(name) LIKE '%tecnolog%' OR lower(name) LIKE '%program%' OR lower(name) LIKE '%inteligencia%' OR lower(name) LIKE '%ciber%' OR lower(name) LIKE '%software%' THEN 'tech'
    WHEN lower(name) LIKE '%música%' OR lower(name) LIKE '%musica%' OR lower(name) LIKE '%cine%' OR lower(name) LIKE '%series%' THEN 'music'
    WHEN lower(name) LIKE '%fitness%' OR lower(name) LIKE '%deporte%' OR lower(name) LIKE '%fútbol%' OR lower(name) LIKE '%futbol%' OR lower(name) LIKE '%yoga%' OR lower(name) LIKE '%outdoor%' THEN 'active'
    WHEN lower(name) LIKE '%fotograf%' OR lower(name) LIKE '%arte%' OR lower(name) LIKE '%diseño%' OR lower(name) LIKE '%literatura%' THEN 'art'
    ELSE 'social' END AS tag_class
FROM interest_categories
