"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames. The functions that take ``(spark, data_dir)``
apply an operator to the tables ``documents``, ``pages`` or ``benchmark`` of a data folder.
"""
