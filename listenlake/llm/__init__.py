"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

Operators take and return DataFrames. Each reads only the columns listed in its docstring, so other
columns can have any name. `queries` applies them to a folder of tables with default parameters.
Nothing else in the library depends on this package.
"""
