"""Whole jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the parquet tables ``loan_applications``,
``application_csv_lines``, ``risk_models`` and ``risk_model_nodes``.
"""
