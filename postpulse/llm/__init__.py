"""Jobs that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame,
with its columns and limits as parameters.  ``jobs`` applies the operators to
the ``documents``, ``pages``, ``labels`` and ``embeddings`` tables under a
folder.
"""
