"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a general function over DataFrames, and where
useful a thin ``*_report`` function that applies it to a whole table and
returns counts and digests instead of texts.
"""
