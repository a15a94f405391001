"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator over plain DataFrames and a job
``job(spark, root)`` that applies it to a folder of Parquet tables. Operators
select the columns they need, so tables may carry any other columns.
"""
