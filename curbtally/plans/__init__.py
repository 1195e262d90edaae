"""Batch jobs.

Each module defines DataFrame transformations, followed by query functions that take ``(spark, data_dir)`` and apply
them to the staged tables. ``sql/`` contains equivalent reference queries that the tests compare against.
"""
