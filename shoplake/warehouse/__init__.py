"""Storage: catalog tables, day-partition overwrite, loads and layouts."""
