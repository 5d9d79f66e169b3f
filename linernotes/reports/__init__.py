"""Reports on tracks, artists and genres."""
