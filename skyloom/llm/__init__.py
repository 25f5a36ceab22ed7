"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and a thin query function of
(spark, folder) that applies it to the tables of a folder.
"""
