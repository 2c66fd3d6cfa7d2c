"""Pipelines: a YAML spec or a list of callables folded over one source into one table."""
