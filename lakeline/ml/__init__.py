"""Training, scoring and run records for multiclass classifiers with Spark MLlib."""
