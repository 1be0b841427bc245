"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and packing.

Nothing else in the library imports this package. See the package's ``README.md`` for a description of each operator.
"""
