"""Operators that turn a text corpus into training data.

Each module is one operator with a general DataFrame interface; ``queries``
applies them to the tables of a data folder.
"""
