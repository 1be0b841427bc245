-- Every message with "doc": its value if that is a well-formed JSON object, else null.
SELECT *, CASE WHEN json_valid(value_text) AND regexp_matches(value_text, '^\s*\{') THEN value_text END AS doc
FROM {{log_messages}}
