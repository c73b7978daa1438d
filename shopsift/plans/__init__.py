"""End-to-end jobs. Each combines sources and operators, writes its output and reports a summary."""
