"""Feed readers and warehouse sinks."""
