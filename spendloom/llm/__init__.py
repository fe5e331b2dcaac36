"""Text preprocessing for language model training: filtering, deduplication, mixing, packing, archives and search.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, operators
preserve all input rows and columns, and output columns overwrite input columns of the same name.
"""
