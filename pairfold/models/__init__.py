"""Baseline synergy models for evaluating split strategies and measuring learnable signal."""
