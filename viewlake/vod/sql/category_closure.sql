WITH RECURSIVE links AS (
    SELECT DISTINCT child_id, parent_id FROM vod_category_category WHERE child_id <> parent_id
), categories AS (
    SELECT DISTINCT id FROM (SELECT unnest([child_id, parent_id]) AS id FROM vod_category_category) WHERE id IS NOT NULL
), walks(category_id, ancestor_id, steps) AS (
    SELECT id, id, 0 FROM categories
    UNION
    SELECT category_id, parent_id, steps + 1
    FROM walks JOIN links ON child_id = ancestor_id
    WHERE steps < (SELECT count(*) FROM categories)
)
SELECT category_id, ancestor_id, min(steps) AS depth, ancestor_id NOT IN (SELECT child_id FROM links) AS is_top
FROM walks
GROUP BY category_id, ancestor_id
