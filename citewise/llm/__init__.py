"""Preparing text and embedding tables for training language models."""
