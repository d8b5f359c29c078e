"""Jobs and analyses, composed from the sources and operators. They take DataFrames or paths."""
