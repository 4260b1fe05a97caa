"""Composable functions that take and return Column expressions."""
