"""Reports and jobs. Each job has a ``run_*`` entry taking (spark, tables_dir)."""
