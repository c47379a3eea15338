"""Input schemas and readers for files, streams and databases."""
