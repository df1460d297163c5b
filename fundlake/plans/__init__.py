"""Model lineage and the jobs that publish the models."""
