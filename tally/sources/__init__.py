"""Where lines come from: text files, line tables, and typed count and name files."""
