"""Spark SQL expression builders.

Most operators generate one expression per column. These are built as SQL strings, because Spark parses a string in
one JVM call whereas a ``Column`` tree takes several calls per node, which adds up to seconds on a wide table. Only
quoted identifiers and numbers are interpolated; strings that come from the data are always passed with ``F.lit``.
"""
