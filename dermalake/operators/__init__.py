"""DataFrame -> DataFrame steps of the workflow."""
