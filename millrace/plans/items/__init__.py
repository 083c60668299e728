"""The item catalogue: loading, publishing, viewing and versioning items."""
