"""Text corpus preprocessing for language-model training.

Every operator is a function from DataFrames to a DataFrame. Unless its docstring says otherwise:

* documents have an integer `doc_id` and a `text`, and null text is treated as empty;
* it preserves all input rows, including duplicates, and all input columns;
* a column that it adds replaces an input column of the same name.

Nothing else in the library imports this package.
"""
