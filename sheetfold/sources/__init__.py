"""Readers: staged sheet tables, raw landing files and uploaded documents."""
