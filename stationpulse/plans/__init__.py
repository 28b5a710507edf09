"""Complete jobs over a folder of tables.  Each job is a function of
``(spark, tables_dir)`` returning the result DataFrame; the tables are
``reading_messages``, ``alert_messages`` and ``countries``."""
