"""Reading tables and export files, decoding them, and writing results."""
