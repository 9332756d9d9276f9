"""Job plans: each public ``*_job(spark, data_dir)`` builds one result DataFrame."""
