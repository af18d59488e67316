"""Entry points that run each job and report against a folder of extracts.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; ``sources.dataset`` lists the
extracts. A query that modifies tables works in a scratch folder on shared storage and leaves
``data_dir`` unchanged. Where a query has a DuckDB SQL equivalent, that SQL follows the function,
and the tests compare their results.
"""
