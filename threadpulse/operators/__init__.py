"""DataFrame operators; each takes and returns DataFrames and works on streams too
unless its docstring says it aggregates a whole table."""
