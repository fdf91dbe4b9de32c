"""Job-market reports. Each takes a SparkSession and the path to a warehouse or raw export directory."""
