"""Statistical models fitted on frequency tables that Spark aggregates from the logs."""
