"""Named jobs over a folder of tables, each (spark, data_dir) -> DataFrame, with reference SQL."""
