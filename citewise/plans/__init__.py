"""Jobs over the input tables: reports, pipelines and publishing."""
