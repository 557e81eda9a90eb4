"""General-purpose DataFrame operators.

Data-dependent operators follow a fit/transform pattern: ``fit_*`` runs Spark jobs and returns small fitted
parameters, and a lazy transform applies them to the same or another DataFrame.
"""
