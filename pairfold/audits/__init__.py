"""Data quality reports for input screens and the folds generated from them."""
