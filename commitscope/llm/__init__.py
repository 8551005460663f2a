"""Operators that prepare web text for training language models.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to a folder of tables with production parameters.
"""
