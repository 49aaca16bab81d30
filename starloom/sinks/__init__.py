"""Writers and load policies: Parquet (plain, partitioned, clustered), quoted CSV,
append / replace / insert-new-keys / upsert loads, and JDBC tables."""
