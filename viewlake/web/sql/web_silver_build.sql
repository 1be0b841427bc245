WITH bronze AS (SELECT * FROM web_bronze)
SELECT * FROM {{latest_lines}}
