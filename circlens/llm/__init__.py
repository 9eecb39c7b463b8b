"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general function, and a
``*_query(spark, data_dir)`` that applies it to the tables of a data folder.
"""
