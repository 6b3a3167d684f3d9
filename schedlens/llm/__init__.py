"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame, plus a
thin query ``(spark, tables_dir) -> DataFrame`` that applies it to its table.
"""
