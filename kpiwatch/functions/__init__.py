"""Column-level helpers: dates, tones, stories, formats and labels."""
