"""Preparing text corpora for training language models.

Each module holds one operator with a general interface; :mod:`toxlake.llm.jobs`
applies the operators to the tables of one data folder.
"""
