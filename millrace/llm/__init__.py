"""Training corpus preparation: filtering, deduplication, mixing, packing and auditing.

Each module implements one operator. The module docstring describes the algorithm, and public
function docstrings cover nulls, duplicate rows and other edge cases. All operators follow two
rules: empty input produces empty output, and an added column overwrites any input column of the
same name, leaving the other input columns unchanged.
"""
