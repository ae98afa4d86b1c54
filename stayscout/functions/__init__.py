"""Column expressions: dates, numbers, JSON, HTML, text, places and labels."""
