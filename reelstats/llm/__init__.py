"""Preparation of text corpora for language models.

Each module holds one operator with a general interface (functions from
DataFrame to DataFrame) and one or more runnable queries ``f(spark, data_dir)``
over the ``documents`` table.  Nothing else in the library imports this
subpackage.
"""
