"""Reports on regional volumes and the risk of tier changes."""
