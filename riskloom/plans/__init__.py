"""End-to-end batch jobs. Each takes its input tables and an output path, and reuses completed stages on restart."""
