"""The orders preset, layer-to-layer jobs, pipelines and the query catalog."""
