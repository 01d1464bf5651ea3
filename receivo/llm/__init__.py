"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator that works on DataFrames; `jobs` applies them to
a folder of tables. Nothing else in the package imports this subpackage.
"""
