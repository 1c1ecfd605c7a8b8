"""Operators that turn raw documents into training data.

Each module holds one operator with a general interface over any DataFrame;
``jobs`` applies them to a folder's ``documents`` table.
"""
