"""Reusable DataFrame transforms shared by the dataset jobs and queries."""
