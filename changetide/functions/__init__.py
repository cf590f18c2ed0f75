"""Column expressions over commit offsets: text forms, parsing, increments."""
