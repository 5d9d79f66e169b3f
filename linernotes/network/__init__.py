"""The collaboration graph: artists are nodes, and edges connect artists who share a track."""
