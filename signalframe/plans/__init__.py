"""Named jobs: each reads the tables of one folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, reads the whole tables it needs with
their declared schemas, and builds one lazy plan; jobs that must store tables
write them below the session's shared folder (``spark.checkpoint.dir``).
"""
