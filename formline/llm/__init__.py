"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring, packing and token files.

Operators take documents with an integer `doc_id` and a string `text`. Those that return documents
pass all other columns through, overwriting any that share a name with an output column.
Nothing else in the library depends on this package.
"""
