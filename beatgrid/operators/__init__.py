"""The data work, as ``DataFrame -> DataFrame`` functions."""
