"""Pipelines that orchestrate multiple jobs on a single lake."""
