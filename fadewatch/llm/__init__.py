"""Text-corpus operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``queries`` applies them to the tables of a data folder.
"""
