"""Readers and writers: landed files, Avro staging, tables and the paged sales API."""
