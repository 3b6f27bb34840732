"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with a ``text`` column and, if they compare documents, an integer
``doc_id``. Other columns may have any name. Operators that return documents pass those columns through, and an
output column replaces any input column with the same name.
"""
