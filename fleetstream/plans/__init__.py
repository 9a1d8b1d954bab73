"""Complete jobs. Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result as a DataFrame (jobs that write return what
they wrote, read back)."""
