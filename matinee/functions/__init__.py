"""Column expressions for delimited lines, JSON payloads, text and UTC timestamps."""
