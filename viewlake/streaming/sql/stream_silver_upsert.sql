WITH bronze AS {{web_bronze_ingest}}
SELECT * EXCLUDE (kafka_key, ingested_at, year, month, day) FROM {{latest_lines}}
