"""The campaign report and its companion jobs, one function per result."""
