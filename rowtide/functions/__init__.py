"""Column-level building blocks: message envelopes, encodings and logical types."""
