"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the stored tables
of that folder with their declared schemas and returns the result DataFrame.
Jobs that write (syncs, corpus builds) write under the session's shared
folder and return the written table read back."""
