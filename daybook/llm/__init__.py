"""Text preprocessing for LLM training: filter, deduplicate, redact, mix, tokenize and pack.

Operators take DataFrames and select only the columns they need, so extra columns never cause name
collisions. Most scan their input more than once, so it should be a materialized table. The rest of
``daybook`` doesn't depend on this package.
"""
