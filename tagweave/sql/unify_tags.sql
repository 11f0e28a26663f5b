WITH asked AS (
  SELECT DISTINCT seq, t.name AS spelling FROM (SELECT seq, unnest(tags) AS t FROM change_requests)
), spellings AS (
  SELECT name AS spelling, category_id, NULL AS seq FROM interest_categories
  UNION ALL SELECT spelling, NULL, seq FROM asked
), counted AS (
  SELECT spelling, min(category_id) AS own_id, count(seq) AS mentions,
         strip_accents(lower(trim(regexp_replace(spelling, '\s+', ' ', 'g')))) AS form
  FROM spellings WHERE trim(regexp_replace(spelling, '\s+', ' ', 'g')) <> '' GROUP BY spelling
)
SELECT spelling, coalesce(arg_min(spelling, own_id) OVER tag, min(spelling) OVER tag), min(own_id) OVER tag, mentions
FROM counted WINDOW tag AS (PARTITION BY form)
