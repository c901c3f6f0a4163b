"""Ready-made jobs: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the raw tables as ``<name>.parquet``.
"""
