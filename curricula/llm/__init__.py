"""Preparing text for language-model training: filters, deduplication, mixing and packing.

Each module holds one operator as a function over DataFrames, and the query that
applies it to the stored tables of a folder.
"""
