"""Operators that turn web pages and raw documents into training data for a language model.

Each operator takes a DataFrame, preserves its columns and adds its own. An added column overwrites
any input column of the same name; no other names are reserved. Null text is treated as empty, text
is never truncated, and empty input produces an empty result with the full schema. Several
operators evaluate their input more than once, so it must be deterministic, such as a materialized
table.
"""
