"""Where results go: text lines, quarantine folders and keyed totals."""
