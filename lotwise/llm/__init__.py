"""Operators that turn raw text into training data for language models.

Nothing else in lotwise imports this package. The package's ``README.md`` describes the
operators, and ``lotwise.llm.queries`` applies each of them to a directory of tables.
"""
