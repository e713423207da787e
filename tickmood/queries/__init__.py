"""Predefined queries: each takes ``(spark, data_dir)``, runs a job over full tables and returns its result.

``data_dir`` contains the Parquet tables defined in :data:`tickmood.schemas.DATASET_SCHEMAS`. Queries write to a
new directory under the session's shared directory. Each module has a ``<module>_sql`` counterpart that computes
the same results in DuckDB SQL, as an independent check.
"""
