"""Jobs over the raw zone. Each module holds DataFrame-level transforms, a
``*_job(spark, root)`` entry that reads the raw zone at ``root``, and, where a
job's result can be stated in SQL, the DuckDB SQL that states it."""
