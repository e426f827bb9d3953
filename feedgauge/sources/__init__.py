"""Schema definitions, schema-validating readers and job output tables."""
