"""Licence notice detection using n-gram matching and diagonal voting."""
