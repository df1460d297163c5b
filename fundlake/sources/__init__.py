"""Raw table layout, payload field mappings and ingestion."""
