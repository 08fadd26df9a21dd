"""Column functions: time parsing, path predicates and CSV field splitting.

All are built from Spark's own SQL functions so they run inside whole-stage
code generation; none calls Python per row.
"""
