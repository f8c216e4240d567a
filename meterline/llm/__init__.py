"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and a
``*_job(spark, data_dir)`` that applies it to the tables of a folder.
Documents are rows with a ``doc_id`` and a ``text``; other columns are
ignored, whatever their names.
"""
