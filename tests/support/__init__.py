"""Shared test utilities: table builders, comparison helpers and unoptimised reference implementations of the jobs."""
