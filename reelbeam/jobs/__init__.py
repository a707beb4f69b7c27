"""Entry points taking ``(spark, tables_dir)``: each reads the raw tables under
``tables_dir`` and returns the report as a DataFrame. Whole jobs that write tables
take their input and output locations explicitly."""
