"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Functions named ``with_...`` add columns
and, like ``withColumn``, replace existing columns of the same name. Functions named ``drop_...`` filter rows and
preserve all columns. Extra columns never affect a function's result, regardless of their names, and ids may be
duplicated or null. Nothing outside this package depends on it.
"""
