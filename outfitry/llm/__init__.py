"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents and the job that
applies it to the `documents` table of a data folder.
"""
