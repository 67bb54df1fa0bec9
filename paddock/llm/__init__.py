"""Operators that turn a crawled corpus into training data.

Each module holds one operator with a general interface and one job that
applies it to the ``documents`` or ``pages`` table of a folder.
"""
