"""Where rows come from and go to: the warehouse catalog, Parquet and CSV exports."""
