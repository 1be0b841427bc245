"""Spark jobs for the data lake of a video service: ingestion, silver tables and audience reports."""
