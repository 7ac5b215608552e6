"""Growing feeds read as streams of landed files and kept current in silver."""
