"""End-to-end jobs: index build and refresh, search, result sinks, table merges."""
