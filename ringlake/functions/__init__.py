"""Column expressions shared by the operators: JSON checks, codecs and times."""
