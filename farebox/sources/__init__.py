"""Sources: landed CSV lines, paged API extracts, file manifests and external tables."""
