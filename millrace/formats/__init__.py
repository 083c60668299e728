"""Payload formats: keyed Avro and JSON messages, and CSV lines."""
