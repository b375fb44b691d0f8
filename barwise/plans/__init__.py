"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables
as ``{name}.parquet``. Jobs are compositions of the operators in
``barwise.operators`` and ``barwise.sources``.
"""
