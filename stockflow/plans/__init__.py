"""Report datasets composed from the operators, one function per dataset.

Functions named like a dataset take ``(spark, base_dir)`` and read the landed
tables under ``base_dir``; the building blocks they call take DataFrames, so
they also run on tables from elsewhere and on small test rows.
"""
