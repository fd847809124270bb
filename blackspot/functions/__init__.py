"""Column expressions used by the sources and operators."""
