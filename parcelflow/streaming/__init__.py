"""File-stream form of the monthly change load."""
