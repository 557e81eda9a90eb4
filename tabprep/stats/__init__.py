"""Distributed statistics used to fit the operators: moments, quantiles, ranks and pairwise moments.

Each function shares its scans across all requested columns. The size of the results collected to the driver depends
on the number of columns, never on the number of rows.
"""
