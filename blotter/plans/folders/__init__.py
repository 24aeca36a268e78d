"""Jobs that read from a folder of exported files."""
