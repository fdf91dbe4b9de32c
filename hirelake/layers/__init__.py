"""The medallion layers: raw rows in bronze, typed rows in silver and the star schema in gold."""
