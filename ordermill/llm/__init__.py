"""Preparation of training text: deduplication, filtering, scoring, storage and packing.

Every module takes DataFrames and returns DataFrames. ``jobs`` applies each
operator to the stored tables with its production settings.
"""
