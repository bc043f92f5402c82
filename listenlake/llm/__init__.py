"""Preparation of language-model training text: extraction, cleaning, deduplication, selection and packing.

Each module holds one operator with its own docstring on method, parameters and
edge cases; :mod:`listenlake.llm.queries` applies them to a folder of tables.
"""
