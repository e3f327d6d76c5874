"""Fold preparation operators, each usable independently."""
