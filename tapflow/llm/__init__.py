"""Preparation of training text: extraction, filtering, deduplication, token budgets, packing.

Each module holds one operator on DataFrames; ``jobs`` runs them over stored tables.
"""
