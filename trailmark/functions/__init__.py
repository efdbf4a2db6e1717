"""Column expressions: UTC calendar parts and epoch seconds, the click-log time format."""
