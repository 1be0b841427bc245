"""Web analytics pipeline: report polling, bronze and silver tables, history backfill and reporting."""
