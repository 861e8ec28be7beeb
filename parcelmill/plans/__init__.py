"""The pricing logic, one package per subject.

Within a package, ``jobs`` stores, reports and publishes results as steps of a run, and
``queries`` offers each result as a function of a session and a folder of source tables. All
other modules map DataFrames to a DataFrame and keep sums as exact decimals.
"""
