"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a `text` column. Row-wise operators return the input with
additional columns, overwriting any existing columns of the same name. Nothing else in
cardloom depends on this package.
"""
