"""Writers and readers for date-partitioned CSV and JSON exports in the data lake."""
