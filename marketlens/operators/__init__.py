"""DataFrame transformations.

DataFrames are unordered, so operators that need ordering or random sampling take `key`: columns
that uniquely identify a row and sort in arrival order. Strings are always compared exactly, with
no case, whitespace or Unicode normalization.
"""
