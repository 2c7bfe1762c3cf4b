"""Column expressions. All use Spark built-in functions and return null instead of raising.

Functions that reference their input more than once take a column name, since an expression would be
re-evaluated for each reference. Chain them with one ``withColumns`` per step.
"""
