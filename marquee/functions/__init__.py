"""Column expressions that parse and normalize the text of a listing."""
