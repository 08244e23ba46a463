"""Complete jobs over the feed tables, each ``job(spark, tables_dir) -> DataFrame``."""
