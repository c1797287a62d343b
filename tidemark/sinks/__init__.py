"""Writers: partitioned Parquet and CSV outputs that read back losslessly."""
