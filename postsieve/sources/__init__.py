"""Readers and writers at the edges of a job: landed tables, lexicons, model, topics, sinks."""
