"""End-to-end jobs. Each reads a `Study`, publishes to an output `Folder` and returns its main table."""
