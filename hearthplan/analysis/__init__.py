"""Analyses of the loaded housing stock, implemented as DataFrame transformations."""
