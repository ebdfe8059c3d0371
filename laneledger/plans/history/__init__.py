"""Jobs that update stored tables with new months, late-arriving files and rate changes."""
