"""Column expressions over numeric array signals.

Everything here builds Spark expressions (higher-order array functions and
arithmetic), so features are computed inside the JVM, row by row, in the
stage that reads or forms the windows.
"""
